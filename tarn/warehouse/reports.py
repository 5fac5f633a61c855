"""Parameterized SQL execution and standard reports over warehouse tables."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    try_parse_url,
)

from tarn.functions.numbers import finite_or_null, sum_or_zero
from tarn.functions.text import ascii_lower, path_segments
from tarn.operators.joins import lookup_join
from tarn.plans.workspace import materialize

REGION_ORDERS_SQL = """
SELECT o_orderkey, n_name, c_mktsegment
FROM {region}
JOIN {nation} ON n_regionkey = r_regionkey
JOIN {customer} ON c_nationkey = n_nationkey
JOIN {orders} ON o_custkey = c_custkey
WHERE r_name = :region
  AND o_orderdate >= CAST(:first_day AS timestamp_ntz)
  AND o_orderdate < CAST(:end_day AS timestamp_ntz)
"""

# Pre-aggregate line items per order, so an order with very many lines does not skew the join.
REVENUE_BY_NATION_SQL = """
WITH priced AS (
    SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS amount FROM {lines}
), per_order AS (
    SELECT l_orderkey, count(*) AS line_count,
           sum(amount) FILTER (WHERE abs(amount) < double('inf')) AS revenue
    FROM priced GROUP BY l_orderkey
), per_segment AS (
    SELECT n_name, c_mktsegment, sum(line_count) AS line_count, count(*) AS order_count,
           sum(revenue) AS revenue
    FROM per_order JOIN {orders} ON o_orderkey = l_orderkey
    GROUP BY n_name, c_mktsegment
)
SELECT *, try_divide(revenue, sum(revenue) OVER (PARTITION BY n_name)) AS nation_share
FROM per_segment
"""

# Spark rewrites each correlated subquery as a join on the outer row's key. Each one reads
# pre-aggregated data, so a skewed customer or order key contributes only a few rows to the join.
# If a flag is null and none is 'R', both NOT IN and IN are unknown, so the CASE returns null.
LAPSED_CUSTOMERS_SQL = """
WITH flags AS (
    SELECT l_orderkey, l_returnflag, count(*) AS lines FROM {lineitem} GROUP BY ALL
), active AS (
    SELECT DISTINCT o_custkey FROM {orders} WHERE o_orderdate >= CAST(:cutoff AS timestamp_ntz)
), lapsed AS (
    SELECT c_custkey, c_name, order_count, latest.o_orderkey AS last_orderkey,
           CAST(latest.o_orderdate AS date) AS last_order_day
    FROM {customer}, LATERAL (
        SELECT count(*) AS order_count, max(struct(o_orderdate, o_orderkey)) AS latest
        FROM {orders} WHERE o_custkey = c_custkey AND o_orderdate IS NOT NULL GROUP BY o_custkey
    )
    WHERE NOT EXISTS (SELECT 1 FROM active WHERE o_custkey = c_custkey)
)
SELECT *,
       coalesce((SELECT sum(lines) FROM flags WHERE l_orderkey = last_orderkey), 0) AS line_count,
       CASE WHEN 'R' NOT IN (SELECT l_returnflag FROM flags WHERE l_orderkey = last_orderkey)
            THEN true
            WHEN 'R' IN (SELECT l_returnflag FROM flags WHERE l_orderkey = last_orderkey)
            THEN false END AS nothing_returned
FROM lapsed
"""


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL query with ``:name`` parameter markers and ``{name}`` view placeholders.

    Parameters are bound as values and never parsed as SQL. The views are scoped to this query,
    which can also reference catalog tables.
    """
    return spark.sql(query, dict(parameters or {}), **(views or {}))


def revenue_by_nation(
    tables: Mapping[str, DataFrame], region: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute revenue by nation and market segment from the five sales tables, keyed by name.

    Orders are first filtered to the region and to ``[start_date, end_date)``, so only their
    line items are aggregated.
    """
    views = dict(tables)
    line_items = views.pop("lineitem").select(
        "l_orderkey", "l_extendedprice", "l_discount"
    )
    parameters = {"region": region, "first_day": start_date, "end_day": end_date}
    orders = materialize(
        run_sql(line_items.sparkSession, REGION_ORDERS_SQL, parameters, views)
    )
    order_keys = orders.select(col("o_orderkey").alias("l_orderkey")).distinct()
    filtered_views = {
        "lines": lookup_join(line_items, order_keys, ["l_orderkey"], "semi"),
        "orders": orders,
    }
    return run_sql(line_items.sparkSession, REVENUE_BY_NATION_SQL, views=filtered_views)


def lapsed_customers(tables: Mapping[str, DataFrame], cutoff: datetime) -> DataFrame:
    """Return customers who have orders, but none on or after ``cutoff``.

    ``tables`` must contain ``customer``, ``orders`` and ``lineitem``.
    """
    spark = tables["customer"].sparkSession
    return run_sql(spark, LAPSED_CUSTOMERS_SQL, {"cutoff": str(cutoff)}, tables)


def order_totals(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return the line count and discounted revenue of each order that has line items."""
    amount = finite_or_null(col("l_extendedprice") * (1 - col("l_discount")))
    totals = line_items.groupBy("l_orderkey").agg(
        count("*").alias("line_count"), F.sum(amount).alias("revenue")
    )
    return orders.join(totals, col("o_orderkey") == col("l_orderkey")).select(
        "o_orderkey", "o_custkey", "line_count", "revenue"
    )


def daily_event_totals(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return event count and total value per ``day`` and event type over an inclusive date range."""
    return (
        events.where(col("day").between(first_day, last_day))
        .groupBy("day", "event_type")
        .agg(
            count("*").alias("event_count"),
            F.sum(finite_or_null("value")).alias("total_value"),
        )
    )


def site_sections(pages: DataFrame) -> DataFrame:
    """Count crawled pages per ``host`` and ``section`` (the first segment of the URL path).

    ``paths`` counts distinct paths, ignoring scheme, query and fragment, so a section with far
    more pages than paths was fetched repeatedly. URLs that cannot be parsed have a null host.
    """

    def url_part(name: str) -> Column:
        return try_parse_url("url", lit(name))

    section = get(path_segments(url_part("PATH")), 0)
    return pages.groupBy(
        ascii_lower(url_part("HOST")).alias("host"), section.alias("section")
    ).agg(
        count("*").alias("pages"),
        count_distinct(url_part("PATH")).alias("paths"),
        count_if(ascii_lower(url_part("PROTOCOL")) == "https").alias("secure_pages"),
        count_if(url_part("QUERY").rlike("(^|&)utm_")).alias("tracked_pages"),
        count(url_part("REF")).alias("fragment_pages"),
    )


def block_totals(blocks: DataFrame, *keys: str) -> DataFrame:
    """Compute totals to verify that a block inventory copy preserved numbers, nulls and strings."""
    return blocks.groupBy(*keys).agg(
        count("*").alias("blocks"),
        sum_or_zero("size_bytes").alias("total_bytes"),
        count_if(col("size_bytes").isNull()).alias("null_sizes"),
        count_if(col("owner_name").isNull()).alias("null_owners"),
        count_distinct("path").alias("files"),
        sum_or_zero(length("path")).alias("path_chars"),
    )
