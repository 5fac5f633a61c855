"""Test the queries on sample tables against SQL or brute force, and the pipeline end to end."""

import hashlib
import os
import struct

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tarn.jobs import get_module_jobs
from tarn.llm import duckdb_sql, packing, queries
from tarn.llm.tables import CORPUS_SCHEMAS
from tests.duckdb_check import assert_same_rows, run_sql
from tests.helpers import rows_of
from tests.llm.samples import apply_random_edits, prose
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.mark.parametrize(
    "name", [n for n in get_module_jobs(queries) if hasattr(duckdb_sql, n.upper())]
)
def test_query_matches_duckdb_sql(spark, data_dir, name):
    expected = run_sql(getattr(duckdb_sql, name.upper()), data_dir)
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_suffix_array_dedup_matches_brute_force_on_sample_documents(spark, data_dir):
    docs = rows_of(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert rows_of(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            [(doc_id, text.encode()) for doc_id, text in docs], 50
        )
    ]


def test_each_pipeline_stage_takes_effect(spark, frame, folder):
    # All documents are synthetic, including the low-quality text and the email address.
    passage = prose(100, 60)
    original = prose(101, 200)
    texts = {
        **{doc_id: prose(doc_id, 80) for doc_id in range(6)},
        **{doc_id: prose(doc_id, 80).replace(" ", "### ") for doc_id in range(6, 12)},
        20: None,
        21: original,
        22: apply_random_edits(original, 0, 2),
        23: f"{prose(23, 90)}\n{passage}",
        24: f"{prose(24, 90)} [{passage}",
        25: passage,
        26: f"{prose(26, 40)} ann [at] example.org",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = frame(CORPUS_SCHEMAS["documents"], *rows, rows[0])
    labels_df = frame(
        CORPUS_SCHEMAS["labels"], *[(doc_id, int(doc_id < 6), 0) for doc_id in range(9)]
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df.write.parquet(f"{folder}/labels.parquet")

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        output_rows = result_df.collect()
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_rows}
        )
        docs_df = frame(CORPUS_SCHEMAS["documents"], *output_rows)
    assert dropped_ids == [{*range(6, 12), 20}, {22}, {25}, set()]
    expected = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in set().union(*dropped_ids)
    }
    expected |= {24: f"{prose(24, 90)} [", 26: f"{prose(26, 40)} [EMAIL]"}
    actual = rows_of(docs_df, "doc_id", "text", "n_chars")
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    packed_rows = rows_of(
        corpus_pipeline.run(spark, folder), "doc_id", "piece", "ids_crc32"
    )
    assert packed_rows == rows_of(
        queries.build_packing_manifest(docs_df), "doc_id", "piece", "ids_crc32"
    )


def test_substring_dedup_leaves_no_unredacted_pii_fragments(spark, frame, data_dir):
    # All numbers and addresses are fake.
    prefix = "Für Auskünfte über alle unsere Angebote rufen Sie an: "
    suffix = f" {prose(1, 20)}"
    texts = [
        f"{prefix}+1 202 555 0147 now",
        f"{prefix}+1 415 555 0199 today, or 192.0.2.17",
    ]
    texts += [
        f"Ask ann@example.org{suffix}",
        f"Write to robert.miller@example.org{suffix}",
    ]
    docs_df = frame(CORPUS_SCHEMAS["documents"], *enumerate(texts))
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs_df = stage(spark, docs_df, data_dir)
    expected = [
        f"{prefix}[PHONE] now",
        " today, or [IP]",
        f"Ask [EMAIL]{suffix}",
        "Write to ",
    ]
    assert rows_of(docs_df, "doc_id", "text") == list(enumerate(expected))


def test_final_stage_outputs_token_ids_for_every_sequence(spark, frame, data_dir):
    texts = {
        doc_id: prose(doc_id, n_words)
        for doc_id, n_words in enumerate([0, 5, 40, 40, 900])
    }
    docs_df = frame(CORPUS_SCHEMAS["documents"], *texts.items())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    sequences = dict(
        rows_of(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = dict.fromkeys(texts, b"")
    slots = rows_of(packed_df, "doc_id", "piece", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in slots:
        actual[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert actual[doc_id] == struct.pack(f"<{len(ids)}I", *ids)


def test_every_stage_handles_empty_input(spark, frame, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, frame(CORPUS_SCHEMAS["documents"]), data_dir).collect() == []
        )


def test_every_stage_handles_nulls_long_texts_and_conflicting_columns(
    spark, frame, data_dir
):
    long_text = prose(0, 40_000)
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        (None, prose(1, 30)),
        (2, long_text),
        (2, long_text),
    ]
    extra_cols = [
        lit(0).alias(name)
        for name in ("kept", "spans", "remaining", "redacted", "length")
    ]
    docs_df = frame(CORPUS_SCHEMAS["documents"], *rows).select("*", *extra_cols)
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [df.columns for df in filtered_dfs] == [corpus_pipeline.DOCUMENT_COLUMNS] * 4
    texts_by_stage = [[text for (text,) in rows_of(df, "text")] for df in filtered_dfs]
    assert [(len(texts), texts.count(long_text)) for texts in texts_by_stage] == [
        (3, 2),
        (4, 1),
        (5, 2),
        (5, 2),
    ]
    assert packed_df.where("piece = 0").count() == 5
