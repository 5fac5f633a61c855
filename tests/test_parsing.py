"""Test the text format parsers on literal samples with explicit expected results.

The reports, logs and trades are synthetic, and many are intentionally malformed.
"""

import json
import random
from contextlib import suppress

import pytest

from tarn.health import reports
from tarn.history import events
from tarn.logs.records import assemble_records, count_hourly_levels
from tarn.logs.signatures import count_signatures
from tarn.sources.screened import ValidatedTable
from tarn.sources.versions import SnapshotTable
from tarn.trades import promotion
from tests.helpers import at, list_data_files, rows_of

DFSADMIN_REPORT = (
    "Replicated Blocks:\r\n\tUnder replicated blocks: 32\r\n\r\nLive datanodes (2):\r\n"
)
FSCK_REPORT = "/f:  Under replicated blk_7. Wants 3, has 2.\n Under-replicated blocks:\t16 (8.0 %)\n"


def test_writes_status_lines(frame, folder):
    captures_df = frame(
        "report_captures",
        *[
            (
                1,
                1,
                at(0, 999_999),
                "/",
                DFSADMIN_REPORT + "Dead datanodes (1):",
                FSCK_REPORT,
            )
        ]
        * 2,
        (2, 1, at(30), "/", DFSADMIN_REPORT, FSCK_REPORT[:-4]),
        (3, 1, at(60), "/", "report: Connection refused", None),
        (4, 1, at(60), "/datasets", DFSADMIN_REPORT, FSCK_REPORT),
    )
    format_counts = (
        "live={}  dead={}  under-replicated(admin)={}  under-replicated(fsck)={}".format
    )
    for _ in range(2):
        status_df = reports.write_status(captures_df, folder, path="/")
    assert rows_of(status_df, "status_line", "fsck_pct") == [
        (f"[2025-03-09 02:00:00]  {format_counts(2, 1, 32, 16)}", 8.0),
        (f"[2025-03-09 02:00:30]  {format_counts(2, 0, 32, 'n/a')}", None),
        (f"[2025-03-09 02:01:00]  {format_counts(*['n/a'] * 4)}", None),
    ]


def test_backlog_episode_spans_failed_polls_and_can_stay_open(frame):
    texts = [
        f"Under replicated blocks: {block_count}"
        for block_count in (0, 5, "?", 9, 9, 0, 2)
    ]
    captures = [(n, 1, at(30 * n), "/", text) for n, text in enumerate(texts)]
    assert rows_of(
        reports.find_backlog_episodes(frame("report_captures", *captures))
    ) == [
        (1, at(30), 3, 9, at(90), at(150), pytest.approx(0.15)),
        (1, at(180), 1, 2, at(180), None, None),
    ]


def test_loads_valid_json_events_and_quarantines_invalid_lines(spark, frame, folder):
    valid = (
        '{"Event":"a.SparkListenerJobEnd","Job ID":4,"Completion Time":1741485600001}'
    )
    mistyped = (
        '{"Event":"Foreign","Job ID":"4","Timestamp":1.5,"time":99999999999999999}'
    )
    invalid = [
        valid[:-1],
        valid + "}",
        f"[{valid}]",
        valid + valid,
        '{"Event":4}',
        "{}",
        "null",
        "",
    ]
    invalid += ['{"Event":"B"}],"complete":true} junk', '{"Event":"C"}],"x":[']
    invalid += ['{"Event":"D"},{}],"x":[1']
    lines = [("app", 1, n, line) for n, line in enumerate([valid, mistyped, *invalid])]

    events_df = events.load_events(frame("event_log_lines", *lines, *lines), folder)
    assert rows_of(events_df, "line_no", "event_kind", "event_time", "job_id") == [
        (0, "JobEnd", at(0, 1000), 4),
        (1, "Foreign", None, None),
    ]
    table = ValidatedTable(spark, folder)
    assert rows_of(table.quarantined(), *events.LINE_KEY, "line") == lines[2:]
    assert table.versions.notes() == {"accepted": 2, "quarantined": len(invalid)}


def test_fuzzed_line_parsing_matches_strict_json_parser(frame, folder):
    valid_line = (
        '{"Event":"SparkListenerTaskEnd","Stage ID":3,"Other":[1.5,{"a":"\\u00e9\\n"},null],'
        '"Task Info":{"Failed":true,"Task ID":12},"Job ID":7}'
    )
    rng, texts = random.Random(6), []
    for _ in range(5_000):
        text = valid_line
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "", "\t", *"{}[]\",:\\ 0-.e'"])
            text = (
                text[:position]
                + inserted
                + text[position + rng.choice([0, 1, 1, 9, 99]) :]
            )
        texts.append(text)

    def get_int_field(obj, name):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) is int else None

    expected = []
    for line_no, text in enumerate(texts):
        with suppress(ValueError):
            event = json.loads(text)
            if isinstance(event, dict) and isinstance(event.get("Event"), str):
                ids = get_int_field(event, "Job ID"), get_int_field(event, "Stage ID")
                expected.append(
                    (line_no, *ids, get_int_field(event.get("Task Info"), "Task ID"))
                )
    lines_df = frame(
        "event_log_lines", *[("app", 1, n, text) for n, text in enumerate(texts)]
    )
    events_df = events.load_events(lines_df, folder)
    assert rows_of(events_df, "line_no", "job_id", "stage_id", "task_id") == expected


def test_field_profile_keeps_last_duplicate_key_and_handles_long_strings(frame):
    long_text = "\\\\n" * 200_000
    line = f'{{"Event":1,"a":[],"\\u0061":"5","b":{{"c":1,"c":2}},"Event":"E","d":"{long_text}"}}'
    profile_df = events.profile_event_fields(
        frame("event_log_lines", *[("app", 1, 1, line)] * 2)
    )
    field_types = {"Event": "string", "a": "string", "b": "object", "d": "string"}
    assert rows_of(profile_df) == [
        ("E", name, json_type, 1, 1) for name, json_type in field_types.items()
    ]


def test_stack_trace_is_merged_into_preceding_log_record(frame):
    invalid_date_line = "25/02/30 02:00:00 INFO A: "
    texts = [
        "orphan",
        "25/03/09 02:00:00 ERROR A$b:  x: y",
        "\tat z",
        "",
        invalid_date_line,
    ]
    lines = [("f", 10 * n, None, None, text) for n, text in enumerate(texts)]
    assert rows_of(assemble_records(frame("log_lines", *lines, *lines))) == [
        ("f", 0, False, None, None, None, None, 1, "orphan"),
        ("f", 10, True, at(), "ERROR", "A$b", " x: y", 3, "\n".join(texts[2:])),
    ]


def test_logger_inherits_threshold_from_nearest_configured_ancestor(frame):
    loggers = ["a", "a.x", "a.b.x", "a.bc", "ab", None]
    lines = [
        ("f", n, None, name, "25/03/09 02:59:59 WARN L: m")
        for n, name in enumerate(loggers)
    ]
    counts_df = count_hourly_levels(
        frame("log_lines", *lines), {"a": "INFO", "a.b": "ERROR"}
    )
    assert rows_of(counts_df) == [
        (at(), name, "WARN", 1) for name in ("a", "a.bc", "a.x")
    ]


def test_signature_normalizes_paths_numbers_and_case(frame):
    texts = ["Lost  /a/1 after 3 Tries ", "lost /b after 41 tries"]
    lines = [
        ("f", n, None, None, f"25/03/09 02:00:00 FATAL L: {m}")
        for n, m in enumerate(texts)
    ]
    signatures_df = count_signatures(frame("log_lines", *lines))
    assert rows_of(signatures_df, "signature", "records") == [
        ("lost <path> after # tries", 2)
    ]


def test_promotion_reconciles_line_counts_and_is_idempotent(spark, frame, folder):
    texts = [
        "trade_id,market,traded_at,price,quantity,side",
        "1,abc,2025-03-09 02:00:00.000,1,1,buy",
        " 01 ,abc,2025-03-09 02:00:00.000,2.5,1,SELL",
        "2,abc,2025-03-09 02:00:00.000,0,1,buy",
        "",
    ]
    lines = [("f", n, at(), text) for n, text in enumerate(texts)]
    frame("landed_trades", *lines, *lines).write.parquet(f"{folder}/raw")
    for _ in range(2):
        counts = promotion.promote(spark, f"{folder}/raw", f"{folder}/processed")

    assert counts == promotion.PromotionCounts(
        lines=5, kept=1, rejected=3, superseded=1
    )
    trades_table = promotion.processed_trades_table(spark, f"{folder}/processed")
    assert rows_of(trades_table.read(), *promotion.TRADE_COLUMNS) == [
        (1, "ABC", at(), 2.5, 1, "sell")
    ]
    assert {file.parent.name for file in list_data_files(trades_table.root)} == {
        "trade_date=2025-03-09"
    }
    rejected_df = SnapshotTable(spark, f"{folder}/processed/rejected").read()
    assert rows_of(rejected_df, "line_no", "reason") == [
        (0, "invalid trade_id"),
        (3, "invalid price"),
        (4, "wrong number of fields"),
    ]
