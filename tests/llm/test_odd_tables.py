"""Test every operator on empty input and on input with conflicting extra column names."""

import pytest
from pyspark.sql.functions import lit

from tarn.llm import bpe, packing, pii, quality
from tarn.llm.collocations import mine_collocations
from tarn.llm.conversations import plan_repairs, summarise_repairs
from tarn.llm.embedding_dedup import link_embeddings
from tarn.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tarn.llm.main_text import extract_main_text
from tarn.llm.substring_dedup import remove_repeated_words
from tarn.llm.suffix_dedup import remove_repeated_bytes
from tarn.llm.token_counts import count_tokens
from tarn.llm.top_k import search_top_k
from tarn.llm.vocabulary import TokenizerFile
from tests.helpers import rows_of
from tests.llm.samples import prose

SCHEMA = "doc_id long, text string, url string, html string, vec_id long, embedding array<float>"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONFLICTING_COLUMNS = (
    "id block host template digest node label lane ticket row length ids spans remaining kept "
    "n_words N_TOKENS n_bytes content holder offset component_id a.b _values _carried_0 "
    "phrase count chunk score rank cutoff shard batch vector place step edit fault segment"
).split()


def load_tokenizer() -> TokenizerFile:
    return TokenizerFile.read("byte_bpe_50k.json", by_word=True)


OPERATORS = {
    "main_text": lambda df, _: extract_main_text(df),
    "personal_data": lambda df, _: pii.redact(df),
    "embeddings": lambda df, _: link_embeddings(df),
    "bpe": lambda df, _: bpe.encode(df, RANKS_FILE),
    "bpe_and_back": lambda df, _: bpe.decode(bpe.encode(df, RANKS_FILE), RANKS_FILE),
    "groups": lambda df, _: cluster_near_duplicates(df),
    "near_duplicates": lambda df, _: drop_near_duplicates(df),
    "quality": lambda df, _: quality.apply_quality_rules(df, []),
    "repeated_bytes": lambda df, _: remove_repeated_bytes(df),
    "packing": lambda df, _: packing.assign_slots(
        packing.chunk_documents(df, load_tokenizer(), 2, keep=df.columns)
    ),
    "sequences": lambda df, folder: packing.assemble_sequences(
        OPERATORS["packing"](df, folder)
    ),
    "repeated_words": lambda df, _: remove_repeated_words(df),
    "token_counts": lambda df, folder: count_tokens(df, load_tokenizer(), folder),
    "collocations": lambda df, _: mine_collocations(df, least_count=2, lang_col="url"),
    "conversations": lambda df, _: summarise_repairs(
        plan_repairs(df, id_col="url", turn_col="doc_id", role_col="html")
    ),
    "top_k": lambda df, _: search_top_k(df, df),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(frame, folder, name):
    assert OPERATORS[name](frame(SCHEMA), folder).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_result(frame, folder, name):
    row = (prose(0, 40), "http://example.org/", "<p>text")
    base_df = frame(SCHEMA, (1, *row, 1, [1.0]), (2, *row, 2, [2.0]), (None,) * 6)
    wide_df = base_df.select(
        "*", *[lit("other").alias(column) for column in CONFLICTING_COLUMNS]
    )
    expected_df = OPERATORS[name](base_df, f"{folder}/a")
    result_df = OPERATORS[name](wide_df, f"{folder}/b")
    compared_cols = [
        column
        for column in expected_df.columns
        if column not in ("sequence_id", "offset")
    ]
    assert rows_of(result_df, *compared_cols) == rows_of(expected_df, *compared_cols)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
