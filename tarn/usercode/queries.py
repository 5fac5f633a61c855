"""Queries that apply user-defined code to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarn.functions.times import elapsed_seconds
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table
from tarn.sources.versions import publish
from tarn.trades.promotion import extract_valid_trades
from tarn.usage.containers import has_run, wait_millis
from tarn.usercode import bars, examples, functions, notebooks, programs, vectors, words
from tarn.usercode.mapreduce import map_reduce
from tarn.warehouse.reports import run_sql


def udf_readable_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format block sizes as human-readable strings using a Python UDF called from SQL."""
    functions.register_scalar_udf(
        spark, "readable_size", examples.readable_size, "string"
    )
    return run_sql(
        spark,
        "SELECT block_id, size_bytes, readable_size(size_bytes) AS size_text FROM {blocks}",
        views={"blocks": read_table(spark, data_dir, "fs_blocks")},
    )


def udf_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's norm and maximum softmax value using a vectorized NumPy UDF."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return functions.apply_batch_udf(
        embeddings_df,
        examples.vector_scores,
        examples.VECTOR_SCORES_SCHEMA,
        "embedding",
    )


def udaf_weighted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the memory-weighted median wait time per cluster and queue."""
    granted_df = (
        read_table(spark, data_dir, "container_allocations")
        .where(col("started_at").isNotNull() & (col("memory_mb") > 0))
        .withColumn("wait_ms", wait_millis())
    )
    medians_df = functions.aggregate_weighted(
        granted_df,
        ["cluster_id", "queue"],
        "wait_ms",
        "memory_mb",
        examples.weighted_median,
        "median_wait_ms",
    )
    return medians_df.withColumnRenamed("rows", "containers")


def udaf_mergeable_memory_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of peak memory utilization per queue, weighted by MB-seconds."""
    runs_df = read_table(spark, data_dir, "container_allocations").where(
        has_run() & col("peak_memory_mb").isNotNull() & (col("memory_mb") > 0)
    )
    duration_seconds = elapsed_seconds("started_at", "ended_at").cast("double")
    utilization_df = runs_df.select(
        "queue",
        (col("peak_memory_mb") / col("memory_mb")).alias("use"),
        (col("memory_mb") * duration_seconds).alias("weight"),
    )
    stats_df = functions.aggregate_mergeable(
        utilization_df,
        ["queue"],
        ["use", "weight"],
        examples.weighted_spread(),
        "spread",
    )
    return stats_df.select("queue", "spread.*").toDF(
        "queue", "containers", "mb_seconds", "mean_use", "stddev_use"
    )


def udtf_split_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each container run at hour boundaries using a Python UDTF called from SQL."""
    functions.register_udtf(
        spark, "split_by_hour", examples.SplitByHour, examples.HOUR_SEGMENTS_SCHEMA
    )
    runs_df = read_table(spark, data_dir, "container_allocations").where(has_run())
    return run_sql(
        spark,
        "SELECT container_id, h.* FROM {runs}, LATERAL split_by_hour(started_at, ended_at) AS h",
        views={"runs": runs_df.select("container_id", "started_at", "ended_at")},
    )


def script_transform_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block's path into depth, zone, file name and extension with an external script."""
    paths_df = read_table(spark, data_dir, "fs_blocks").select("block_id", "path")
    return programs.pipe_through_command(
        paths_df, programs.path_parser_command(), programs.PATH_PARTS_SCHEMA
    )


def notebook_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily container counts and trend metrics per cluster using pandas-style code."""
    requests_df = read_table(spark, data_dir, "container_allocations").select(
        "container_id", "cluster_id", "requested_at"
    )
    counts_df = notebooks.apply_pandas_on_spark(
        requests_df, "container_id", notebooks.daily_counts
    )
    return notebooks.apply_to_groups(
        counts_df, ["cluster_id"], notebooks.daily_trend, notebooks.TREND_SCHEMA
    )


def word_count_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of all documents, then compute word counts from it."""
    index_df = words.inverted_index(read_table(spark, data_dir, "documents"))
    return words.word_counts(
        publish(index_df, new_scratch_path(spark, "inverted_index"))
    )


def map_reduce_turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into turnover bars of 1,000 per market and day using a MapReduce job."""
    trades_df = extract_valid_trades(read_table(spark, data_dir, "landed_trades"))
    return map_reduce(trades_df.select(*bars.TRADE_COLUMNS), bars.turnover_bars())


def embedding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary features for each embedding using Spark's built-in array functions."""
    return vectors.vector_features(read_table(spark, data_dir, "embeddings"))
