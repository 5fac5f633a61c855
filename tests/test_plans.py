"""Test query plan properties that only matter at scale."""

import re

import pytest

from tarn.jobs import get_all_jobs
from tarn.session import temporary_settings
from tarn.trades.promotion import parse_lines
from tests.helpers import explain_plan


@pytest.fixture
def plan(spark, data_dir):
    def explain_job(job_name: str) -> str:
        # Tiny input splits make the input look large, so it is not repartitioned before parsing.
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            return explain_plan(get_all_jobs()[job_name](spark, data_dir))

    return explain_job


def get_shuffled_columns(plan_text: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def test_filtered_scan_prunes_columns_and_pushes_down_predicates(plan):
    plan_text = plan("scan_large_containers")
    read_schema = re.search("ReadSchema.*", plan_text)[0]
    pushed_filters = re.search("PushedFilters.*", plan_text)[0]
    assert "diagnostics" not in read_schema and "tags" not in read_schema
    assert all(
        name in pushed_filters
        for name in ("requested_at", "queue", "memory_mb", "user_name")
    )


@pytest.mark.parametrize(
    "name", ["job_summary", "executor_metrics", "log_level_rollup"]
)
def test_raw_lines_are_parsed_before_any_shuffle(plan, name):
    shuffled_cols = get_shuffled_columns(plan(name))
    assert shuffled_cols and "line" not in shuffled_cols


@pytest.mark.parametrize(("files", "is_spread"), [(1, True), (4, False)])
def test_trade_lines_are_repartitioned_only_with_too_few_files(
    spark, folder, files, is_spread
):
    # The lines are synthetic and only need to total about 1 MB.
    lines_df = spark.range(20_000, numPartitions=files).selectExpr(
        "sha2(string(id), 256) AS line"
    )
    lines_df.write.parquet(f"{folder}/lines")
    parsed_df = parse_lines(spark.read.parquet(f"{folder}/lines"))
    assert ("line" in get_shuffled_columns(explain_plan(parsed_df))) == is_spread


def test_event_parsing_prunes_unused_fields(plan):
    plan_text = plan("executor_metrics")
    assert "JVM GC Time" in plan_text and "Shuffle Write Metrics" not in plan_text
    assert "StringContains(line,TaskEnd)" in plan_text


def test_tasks_are_projected_and_partially_deduplicated_before_shuffle(plan):
    plan_text = plan("approx_task_quantiles")
    shuffled_cols = get_shuffled_columns(plan_text)
    assert "duration" in shuffled_cols and not shuffled_cols & {"launched", "finished"}
    assert "row_number(), 1, Partial" in plan_text


def test_time_travel_pushes_down_version_filter_and_aggregates_before_shuffle(plan):
    plan_text = plan("snapshot_as_of")
    assert (
        "LessThanOrEqual(commit_version,20)" in plan_text
        and "partial_max_by" in plan_text
    )


@pytest.mark.parametrize(
    "name", ["replica_audit", "node_liveness", "oversized_containers"]
)
def test_reports_avoid_python_udfs_and_cartesian_products(plan, as_at_scale, name):
    assert not re.search("Python|Cartesian|NestedLoop", plan(name))


def test_short_series_share_one_shuffle_and_need_no_checkpoint(plan):
    plan_text = plan("entry_validity_periods")
    assert (
        "ExistingRDD" not in plan_text
        and len(re.findall(r"\) Exchange\n", plan_text)) == 1
    )


def test_order_lines_are_filtered_by_semi_join_before_aggregation(plan):
    plan_lines = plan("sql_revenue_by_nation").split("\n\n")[0].splitlines()
    semi_join_idx = next(
        idx for idx, line in enumerate(plan_lines) if "LeftSemi" in line
    )
    assert (
        "Exchange" not in plan_lines[semi_join_idx + 1]
        and "Aggregate" not in plan_lines[semi_join_idx + 1]
    )
    assert "HashAggregate" in "".join(plan_lines[semi_join_idx - 3 : semi_join_idx])
