"""Warehouse jobs that run on the tables in a data directory."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarn.functions.addresses import with_url_parts
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table, read_tables
from tarn.usage.containers import has_failed
from tarn.usage.summaries import daily_summary
from tarn.warehouse import backup, catalog, hive, layout, reports

BACKED_UP_TABLES = ("wallets", "fs_blocks", "catalog_history")
BACKUP_TIMES = (datetime(2025, 3, 9, 13, 30), datetime(2025, 3, 9, 16))
SLOW_START_THRESHOLD = timedelta(seconds=10)


def backup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive backups of the warehouse tables and return their manifests."""
    tables = {name: read_table(spark, data_dir, name) for name in BACKED_UP_TABLES}
    destination = new_scratch_path(spark, "backups")
    for backup_time in BACKUP_TIMES:
        backup.back_up(spark, tables, destination, backup_time)
    return backup.read_manifests(spark, destination)


def create_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily usage per cluster and queue as a managed table partitioned by day."""
    summary = daily_summary(read_table(spark, data_dir, "container_allocations"))
    table_name = catalog.identifier(
        catalog.create_unique_database(spark, "usage"), "daily_summary"
    )
    return catalog.save_table(summary, table_name, ["day"])


def route_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route failed, slow-starting and master containers from one source into separate tables."""
    routes = {
        "failed": has_failed(),
        "slow_start": col("started_at") - col("requested_at")
        > lit(SLOW_START_THRESHOLD),
        "masters": col("is_master"),
    }
    containers = read_table(spark, data_dir, "container_allocations")
    tables = catalog.route(
        containers, catalog.create_unique_database(spark, "routes"), routes
    )
    return _union_with_label(tables, "route").select(
        "route", "container_id", "app_id", "exit_code"
    )


def bucketed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count and revenue per order, bucketing on the join key to avoid a shuffle."""
    orders, line_items = read_tables(spark, data_dir, "orders", "lineitem")
    database = catalog.create_unique_database(spark, "sales")
    num_buckets = catalog.choose_bucket_count(line_items)
    return reports.order_totals(
        catalog.save_bucketed(orders, f"{database}.orders", "o_orderkey", num_buckets),
        catalog.save_bucketed(
            line_items, f"{database}.lineitem", "l_orderkey", num_buckets
        ),
    )


def sql_revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of 1997 revenue in Asia by nation and market segment."""
    table_names = ("lineitem", "orders", "customer", "nation", "region")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return reports.revenue_by_nation(tables, "ASIA", date(1997, 1, 1), date(1998, 1, 1))


def sql_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose last order was before August 2000, using correlated SQL subqueries."""
    tables = {
        n: read_table(spark, data_dir, n) for n in ("customer", "orders", "lineitem")
    }
    return reports.lapsed_customers(tables, datetime(2000, 8, 1))


def split_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page URL into its components and extract the ``utm_source`` parameter."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_parts(urls, "url", "utm_source")


def site_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled pages, HTTPS URLs and UTM-tagged URLs by host and first path segment."""
    return reports.site_sections(read_table(spark, data_dir, "pages"))


def zorder_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the block inventory so that filters on size or modification time can skip files."""
    clustered_df = layout.write_z_ordered(
        read_table(spark, data_dir, "fs_blocks"),
        ["size_bytes", "modified_at"],
        "block_id",
        new_scratch_path(spark, "clustered_blocks"),
    )
    return clustered_df.select("block_id", "size_bytes", "modified_at", "z_value")


def legacy_format_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the block inventory as text, SequenceFile, RCFile and Avro, and total each copy."""
    hive_session = hive.get_hive_session(spark)
    blocks = read_table(hive_session, data_dir, "fs_blocks").select(
        "block_id", "cluster_id", "path", "size_bytes", "owner_name"
    )
    database = catalog.create_unique_database(hive_session, "legacy")
    tables = {
        name: hive.save_as_format(blocks, f"{database}.blocks_{name}", name)
        for name in hive.STORAGE_FORMATS
    }
    combined_df = _union_with_label(tables, "storage_format")
    totals = reports.block_totals(combined_df, "storage_format", "cluster_id")
    return hive.materialize_for_session(
        totals, spark, new_scratch_path(spark, "legacy_totals")
    )


def registered_function_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the letters and digits in user names and application IDs with Hive's mask UDF."""
    hive_session = hive.get_hive_session(spark)
    with hive.compiled_function(hive_session, hive.MASK_UDF_CLASS) as mask:
        masked_df = read_table(hive_session, data_dir, "container_allocations").select(
            "container_id",
            mask("user_name").alias("masked_user"),
            mask("app_id").alias("masked_app"),
        )
        return hive.materialize_for_session(
            masked_df, spark, new_scratch_path(spark, "masked_containers")
        )


def _union_with_label(tables: dict[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = [df.withColumn(label_col, lit(name)) for name, df in tables.items()]
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)
