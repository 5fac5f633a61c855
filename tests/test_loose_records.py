"""Test stored variant records and path queries against Python's JSON parser."""

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Context, Decimal

from tarn.history import loose_records, queries
from tarn.history.events import LINE_KEY
from tarn.history.loose_records import PathQuery
from tarn.sources.tables import read_table
from tests.helpers import sort_rows, rows_of

MISSING = []


def iter_scalars(field_name: str | None, value) -> Iterator[tuple]:
    if isinstance(value, dict | list):
        children = (
            value.items()
            if isinstance(value, dict)
            else ((field_name, v) for v in value)
        )
        for name, child in children:
            yield from iter_scalars(name, child)
    elif isinstance(value, Decimal):
        yield field_name, "number", f"{value.normalize(Context(99)) or Decimal(0):f}"
    elif isinstance(value, bool):
        yield field_name, "boolean", json.dumps(value)
    else:
        yield field_name, "null" if value is None else "string", value


def resolve_path(value, path):
    for step in path:
        valid_steps = range(len(value)) if isinstance(value, list) else value
        value = (
            value[step]
            if isinstance(value, dict | list) and step in valid_steps
            else MISSING
        )
    return value


def reference_scalar_counts(
    lines: list[tuple], path_queries: dict[str, PathQuery]
) -> list[tuple]:
    keys_by_scalar = defaultdict(list)
    for *key, line in set(lines):
        try:
            record = json.loads(
                line, parse_float=Decimal, parse_int=Decimal, parse_constant=int
            )
        except ValueError:
            continue
        for name, query in path_queries.items() if isinstance(record, dict) else ():
            comparisons = [
                (resolve_path(record, path), expected)
                for path, expected in query.where.items()
            ]
            if all(
                a == b and isinstance(a, bool) == isinstance(b, bool)
                for a, b in comparisons
            ):
                field_names = [
                    None,
                    *(step for step in query.path if isinstance(step, str)),
                ]
                for scalar in iter_scalars(
                    field_names[-1], resolve_path(record, query.path)
                ):
                    keys_by_scalar[name, *scalar].append(tuple(key))
    return sort_rows(
        (*scalar, len(keys), len(set(keys))) for scalar, keys in keys_by_scalar.items()
    )


def test_path_queries_handle_mixed_types_at_any_depth(frame, folder, as_at_scale):
    # Synthetic lines; the last few are intentionally malformed.
    texts = [
        '{"a": [1, 1.0, 1.50, 10, 1e1, 15E-1, "1", true, "true", null, "null", [], {}], "ok":true}',
        '{"a": [0, -0, -0.0, 0e5, 1e-7, 0.00000001, 2e23, -1.25e+2, 100.0, 1.2345678901234567e9]}',
        '{"a": [12345678901234567890123, 9007199254740993, 0.10000000000000000001], "ok": 1.0}',
        '{"a": [{"b": 1, "c": [2, {"b": 3}]}, 4], "ok": "true", "A": 5}',
        ' {"a": 1, "\\u0061": {"x": 1, "x": "l\\u00e4st\\n"}, "ok": false, "ok": true} ',
        '{"a": null, "ok": null, "say \\"x\\"?": {"": "odd names", "a.b": 2}}',
        '{"a": ' + "[" * 11 + '{"deep": [7]}, 8' + "]" * 11 + "}",
        '{"a": "{\\"b\\": 1}"}',
        *[
            '{"a": 9',
            '{"a": 9} x',
            '{"a": 9},{"a": 9}',
            '[{"a": 9}]',
            '{"a": NaN}',
            "{'a': 9}",
        ],
        "",
    ]
    lines = [("app", 1, line_no, text) for line_no, text in enumerate(texts)] * 2
    path_queries = loose_records.parse_path_queries("""{
        "all": {"path": []}, "a": {"path": ["a"]}, "inner": {"path": ["a", 0, "c", 1]},
        "odd": {"path": ["say \\"x\\"?", ""]}, "dot": {"path": ["say \\"x\\"?", "a.b"]},
        "true": {"path": ["a"], "where": [[["ok"], true]]},
        "one": {"path": ["a"], "where": [[["ok"], 1]]},
        "null": {"path": ["a"], "where": [[["ok"], null]]}}""")
    records_df = loose_records.store_records(
        frame("event_log_lines", *lines), LINE_KEY, folder
    )
    assert records_df.dtypes[-1] == ("record", "variant") and records_df.count() == 8
    assert rows_of(
        loose_records.run_path_queries(records_df, path_queries)
    ) == reference_scalar_counts(lines, path_queries)
    query_subset = {name: path_queries[name] for name in ("a", "null")}
    assert rows_of(
        loose_records.run_path_queries(records_df, query_subset)
    ) == reference_scalar_counts(lines, query_subset)


def test_counts_records_with_null_key_column(frame, folder):
    rows = (None, 1, '{"a": [2, 2]}'), ("f", 1, '{"a": 2}')
    lines_df = frame("file string, no int, line string", *rows)
    records_df = loose_records.store_records(lines_df, ["file", "no"], folder)
    result_df = loose_records.run_path_queries(records_df, {"twos": PathQuery(["a"])})
    assert rows_of(result_df) == [("twos", "a", "number", "2", 3, 2)]


def test_predefined_path_queries_match_reference_on_dirty_event_logs(spark, rough_dir):
    lines = rows_of(read_table(spark, rough_dir, "event_log_lines"))
    expected = reference_scalar_counts(lines, queries.EVENT_PATH_QUERIES)
    assert rows_of(queries.query_event_paths(spark, rough_dir)) == expected
