"""Test key-range pruning and the reads it saves as a streaming sink's table grows."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarn.functions.times import from_epoch_micros
from tarn.plans.pruning import build_pruning_filter, compute_covering_ranges
from tarn.session import temporary_settings
from tarn.streaming.sinks import InsertOnlySink, UpsertSink
from tests.helpers import rows_of

BATCH_ROWS = 20_000
# Hadoop's statistics omit vectored reads. Small pages keep the page-to-batch ratio seen at scale.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.page.row.count.limit": "2000",
}


@pytest.mark.parametrize(
    ("values", "most", "expected"),
    [
        ([None], 3, []),
        ([5, 5, None, 6, 7], 3, [(5, 7)]),
        ([1, 2, 500, 900, 901, 903], 1, [(1, 903)]),
        ([1, 2, 500, 900, 901, 903], 3, [(1, 2), (500, 500), (900, 903)]),
        (
            [-(2**63), 0, 1, 90, 2**63 - 1],
            4,
            [(-(2**63),) * 2, (0, 1), (90, 90), (2**63 - 1,) * 2],
        ),
    ],
)
def test_covering_ranges_exclude_widest_gaps(frame, values, most, expected):
    assert (
        compute_covering_ranges(frame("n long", *zip(values)), col("n"), most)
        == expected
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_pruning_filter_has_no_false_negatives(frame, kind):
    rng = random.Random(0)
    key_values = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(5)
    ]
    keys_df = frame("n long", (None,), *zip(key_values)).select(col("n").cast(kind))
    assert rows_of(
        keys_df.where(build_pruning_filter(keys_df, "n", most_listed=10))
    ) == rows_of(keys_df)


def test_bytes_read_stay_flat_over_fifty_batches_despite_late_records(spark, folder):
    def make_batch(start: int, end: int) -> DataFrame:
        return spark.range(start, end, numPartitions=1).withColumn(
            "t", from_epoch_micros("id")
        )

    def measure_bytes_read(lookup: Callable[[], DataFrame]) -> int:
        storage_stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        bytes_before = storage_stats.get("file").getLong("bytesRead")
        assert {7, max_id} <= set(lookup().toArrow()["id"].to_pylist())
        return storage_stats.get("file").getLong("bytesRead") - bytes_before

    insert_sink = InsertOnlySink(f"{folder}/a", ["id"], "t")
    upsert_sink = UpsertSink(f"{folder}/b", ["id"])
    measurements = []
    with temporary_settings(spark, READ_METRICS_CONF):
        for batch_id in range(50):
            max_id = BATCH_ROWS * (batch_id + 1) - 1
            batch_df = make_batch(BATCH_ROWS * batch_id, max_id + 1)
            insert_sink.write(batch_df, batch_id)
            upsert_sink.write(batch_df, batch_id)
            if batch_id in (9, 49):
                lookup_df = batch_df.union(make_batch(7, 8))
                time_lookup_bytes = measure_bytes_read(
                    lambda: insert_sink.keys_around(lookup_df, batch_id + 1)
                )
                key_lookup_bytes = measure_bytes_read(
                    lambda: upsert_sink.read(spark, batch_id, lookup_df.drop("t"))
                )
                measurements.append((time_lookup_bytes, key_lookup_bytes))
    # The tables have grown fivefold, but the only extra reads are the footers of four more summaries.
    assert all(
        BATCH_ROWS < final < 1.25 * baseline for baseline, final in zip(*measurements)
    )
