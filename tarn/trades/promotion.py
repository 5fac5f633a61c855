"""Validate raw trade lines, quarantine invalid ones, and keep the latest record per trade."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    size,
    split,
    trim,
    upper,
    when,
)

from tarn.functions.text import ascii_lower, empty_to_null
from tarn.functions.times import day_of
from tarn.operators.latest import last_per_key
from tarn.plans.sizing import spread
from tarn.plans.workspace import checkpoint
from tarn.sources.schemas import SCHEMAS
from tarn.sources.versions import SnapshotTable

LINE_KEY = ["file_name", "line_no"]
ARRIVAL_ORDER = ["landed_at", *LINE_KEY]
TRADE_COLUMNS = ["trade_id", "market", "traded_at", "price", "quantity", "side"]


@dataclass(frozen=True)
class PromotionCounts:
    """Counts of distinct raw lines, in total and by outcome."""

    lines: int
    kept: int
    rejected: int
    superseded: int


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and a rejection ``reason`` that is null if it is valid."""
    fields = col("_fields")
    raw_fields = {
        name: trim(get(fields, index)) for index, name in enumerate(TRADE_COLUMNS)
    }
    side = ascii_lower(raw_fields["side"])
    typed_columns = {
        "trade_id": _cast_if_matches(raw_fields["trade_id"], r"\d{1,18}", "long"),
        "market": upper(empty_to_null(raw_fields["market"])),
        "traded_at": _cast_if_matches(
            raw_fields["traded_at"],
            r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
            "timestamp_ntz",
        ),
        "price": _parse_positive_amount(raw_fields["price"]),
        "quantity": _parse_positive_amount(raw_fields["quantity"]),
        "side": when(side.isin("buy", "sell"), side),
    }
    reason = coalesce(
        when(size(fields) != len(TRADE_COLUMNS), "wrong number of fields"),
        *[when(col(name).isNull(), f"invalid {name}") for name in TRADE_COLUMNS],
    )
    # Exploding a one-element array makes Spark split each line once instead of once per reference.
    split_fields = explode(array(split("line", ",", len(TRADE_COLUMNS) + 1)))
    parsed = (
        spread(lines, is_light=True)
        .withColumn("_fields", split_fields)
        .withColumns(typed_columns)
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def get_latest_trades(parsed: DataFrame) -> DataFrame:
    """Keep the last valid line to arrive for each trade, so corrections replace earlier records."""
    valid = parsed.where(col("reason").isNull()).select(*TRADE_COLUMNS, *ARRIVAL_ORDER)
    return last_per_key(valid, ["trade_id"], ARRIVAL_ORDER, flat=True).select(
        *TRADE_COLUMNS, day_of("traded_at").alias("trade_date"), "file_name"
    )


def extract_valid_trades(lines: DataFrame) -> DataFrame:
    """Return the trades that ``promote`` would keep, computed directly from the raw lines."""
    return get_latest_trades(parse_lines(lines))


def promote(spark: SparkSession, raw_path: str, processed_path: str) -> PromotionCounts:
    """Promote raw lines to the ``trades`` and ``rejected`` tables under ``processed_path``.

    Trades are partitioned by day. They are committed only after the written row counts reconcile
    with the number of distinct input lines, and the counts are stored in the version's metadata.
    """
    lines = spark.read.schema(SCHEMAS["landed_trades"]).parquet(raw_path)
    line_if_rejected = when(col("reason").isNotNull(), col("line"))
    parsed = checkpoint(
        parse_lines(lines).withColumn("line", line_if_rejected).distinct()
    )
    is_valid = col("reason").isNull()

    quarantine = SnapshotTable(spark, f"{processed_path}/rejected")
    rejected_version = quarantine.write(
        parsed.where(~is_valid).select(*LINE_KEY, "reason", "line")
    )
    line_count, superseded_count = parsed.agg(
        count("*"), count_if(is_valid) - count_distinct(when(is_valid, col("trade_id")))
    ).first()

    def reconcile_counts(written: DataFrame) -> dict:
        counts = PromotionCounts(
            line_count, written.count(), quarantine.read().count(), superseded_count
        )
        if counts.kept + counts.rejected + counts.superseded != counts.lines:
            raise RuntimeError(f"Lines were lost or doubled: {counts}")
        return {"counts": asdict(counts), "rejected_version": rejected_version}

    table = processed_trades_table(spark, processed_path)
    table.write(
        get_latest_trades(parsed), partition_by=["trade_date"], review=reconcile_counts
    )
    return PromotionCounts(**table.notes()["counts"])


def processed_trades_table(spark: SparkSession, processed_path: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{processed_path}/trades")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` if it fully matches ``pattern``, otherwise return null.

    A plain cast would also accept signs, exponents and partial timestamps.
    """
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _parse_positive_amount(text: Column) -> Column:
    """Parse a strictly positive decimal, returning null for anything else."""
    return _cast_if_matches(text, r"(?=.*[1-9])\d{1,10}(\.\d{1,8})?", "decimal(18,8)")
