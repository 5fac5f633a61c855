"""Export and import round trips for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.plans.workspace import new_scratch_path
from tarn.sources import records
from tarn.sources.formats import RAW_RECORD_COL, export_files, load_files, read_files
from tarn.sources.tables import read_table


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wallets to CSV and load them back, validating each record."""
    wallets_df = read_table(spark, data_dir, "wallets")
    path = new_scratch_path(spark, "wallets")
    export_files(wallets_df, f"{path}/csv", "csv")
    table = load_files(spark, f"{path}/csv", "csv", wallets_df.schema, f"{path}/table")
    return table.accepted().drop(RAW_RECORD_COL)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the containers as nested JSON Lines, then read them back and flatten them."""
    nested_df = records.nest_containers(
        read_table(spark, data_dir, "container_allocations")
    )
    path = new_scratch_path(spark, "containers_json")
    export_files(nested_df, path, "json")
    return records.flatten_containers(read_files(spark, path, "json", nested_df.schema))


def orc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the block inventory to compressed ORC and read it back."""
    blocks_df = read_table(spark, data_dir, "fs_blocks")
    path = new_scratch_path(spark, "blocks_orc")
    export_files(blocks_df, path, "orc")
    return read_files(spark, path, "orc", blocks_df.schema)


def xml_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nodes as XML with nested and repeated elements, then read and flatten them."""
    nested_df = records.nest_nodes(read_table(spark, data_dir, "datanodes"))
    path = new_scratch_path(spark, "nodes_xml")
    export_files(nested_df, path, "xml", rowTag=records.NODE_TAG)
    return records.flatten_nodes(
        read_files(spark, path, "xml", nested_df.schema, rowTag=records.NODE_TAG)
    )
