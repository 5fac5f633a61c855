"""Test approximate and machine learning jobs against error bounds and held-out accuracy."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarn.history import queries as history
from tarn.history.duckdb_sql import TASKS_CTE
from tarn.learning import failures, profiles, regression
from tarn.learning.queries import TRAINING_CUTOFF
from tarn.logs import queries as logs
from tarn.logs import templates
from tarn.logs.duckdb_sql import PARSED_LINES
from tarn.sources.tables import read_table
from tarn.sources.versions import SnapshotTable
from tarn.usage import queries as usage
from tests.duckdb_check import run_sql
from tests.helpers import at, rows_of


def test_approx_distinct_counts_are_within_five_percent(spark, rough_dir):
    exact = run_sql(
        """SELECT coalesce(day::varchar, 'all') AS period, count(*), count(DISTINCT app_id),
                  count(DISTINCT user_name), count(DISTINCT node_id)
           FROM (SELECT *, requested_at::date AS day FROM container_allocations)
           GROUP BY ROLLUP (day) ORDER BY period""",
        rough_dir,
    )
    estimates = rows_of(usage.approx_distinct_usage(spark, rough_dir))
    for estimate, row in zip(estimates, exact.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_durations_within_rank_error(spark, rough_dir):
    sql = f"""WITH {TASKS_CTE} SELECT locality, list(duration ORDER BY duration) AS durations
              FROM tasks WHERE duration IS NOT NULL GROUP BY locality"""
    exact = {
        row["locality"]: row["durations"] for row in run_sql(sql, rough_dir).to_pylist()
    }
    estimates = history.approx_task_quantiles(spark, rough_dir).collect()
    assert {row.locality: row.tasks for row in estimates} == {
        k: len(v) for k, v in exact.items()
    }
    for locality, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = np.flatnonzero(np.array(exact[locality]) == value) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_least_squares_matches_numpy_with_collinear_and_constant_features(frame):
    rng = np.random.default_rng(1)
    large = rng.integers(0, 10**10, 60)
    small = rng.integers(0, 9, 60)
    features = np.column_stack([large, small, 2 * large, np.full(60, 7)])
    label = large / 1e8 - 3 * small + rng.normal(size=60)
    rows = [(n, *features[n].tolist(), float(label[n])) for n in range(60)]
    df = frame("n int, a long, b long, c long, d long, y double", *rows)

    model = regression.fit_least_squares(df, list("abcd"), "y")
    design_matrix = np.column_stack([large / 1e10, small, np.ones(60)])
    predicted = [y for _, y in rows_of(df.select("n", model.predict()))]
    assert predicted == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, label)[0]
    )
    unfitted_model = regression.fit_least_squares(df.limit(0), ["a"], "y")
    assert df.select(unfitted_model.predict()).first()[0] is None


def test_runtime_model_beats_mean_baseline_on_held_out_tasks(spark, data_dir, folder):
    lines_df = read_table(spark, data_dir, "event_log_lines")
    scores = regression.score_task_runtimes(
        lines_df, TRAINING_CUTOFF, folder
    ).toPandas()
    training = scores[scores.in_training]
    held_out = scores[~scores.in_training]
    rmse = np.sqrt(((held_out.predicted_ms - held_out.actual_ms) ** 2).mean())
    assert training.predicted_ms.mean() == pytest.approx(training.actual_ms.mean())
    assert rmse < np.sqrt(
        ((training.actual_ms.mean() - held_out.actual_ms) ** 2).mean()
    )
    metadata = SnapshotTable(spark, folder).notes()
    assert metadata["held_out"]["root_mean_square_ms"] == pytest.approx(rmse)
    assert (
        tuple(regression.LinearModel(**metadata["model"]).coefficients)
        == regression.TASK_FEATURE_COLUMNS
    )


def test_failure_model_beats_base_rate_on_held_out_containers(spark, data_dir, folder):
    containers_df = read_table(spark, data_dir, "container_allocations")
    scores = failures.train_and_score_containers(
        containers_df, TRAINING_CUTOFF, folder
    ).toPandas()
    assert scores.probability.between(0, 1).all()
    labelled = scores.dropna()
    failed = labelled.failed.to_numpy(bool)
    probabilities = labelled.probability.to_numpy()
    auc = (
        np.sign(probabilities[failed][:, None] - probabilities[~failed]).mean() + 1
    ) / 2

    def log_loss(probability):
        return -np.log(np.where(failed, probability, 1 - probability)).mean()

    assert auc >= 0.6 and log_loss(probabilities) < log_loss(failed.mean())
    assert SnapshotTable(spark, folder).notes()["quality"] == pytest.approx(
        {
            "labelled": len(labelled),
            "area_under_roc": auc,
            "log_loss": log_loss(probabilities),
        }
    )


def test_failure_model_returns_probability_without_positive_labels(frame, folder):
    success = {"started_at": at(), "exit_code": 0}
    rows = [{"container_id": n, "requested_at": at(n), **success} for n in range(3)]
    scores_df = failures.train_and_score_containers(
        frame("container_allocations", *rows), at(2), folder
    )
    assert rows_of(scores_df) == [(2, False, pytest.approx(0.25))]


def test_application_profiles_form_five_compact_clusters(spark, data_dir, folder):
    containers_df = read_table(spark, data_dir, "container_allocations")
    assignments = profiles.cluster_applications(containers_df, folder).toPandas()
    points = np.log1p(assignments[list(profiles.FEATURE_COLUMNS)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(set(assignments.profile)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[assignments.profile == n].mean(axis=0) for n in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments.profile).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), assignments.profile].sum()
        <= 0.4 * (points**2).sum()
    )
    assert len(SnapshotTable(spark, folder).notes()["centres"]) == 5


def test_each_distinct_point_gets_own_profile_when_fewer_than_k(frame, folder):
    timestamps = {"started_at": at(), "ended_at": at(1)}
    rows = [
        {"app_id": app, "memory_mb": mb, **timestamps}
        for app, mb in zip("abcd", (1, 1, 9, 0))
    ]
    result_df = profiles.cluster_applications(
        frame("container_allocations", *rows), folder
    )
    assert rows_of(result_df, "app_id", "profile") == [("a", 0), ("b", 0), ("c", 1)]


def test_learn_templates_recovers_source_templates(frame, as_at_scale):
    # Synthetic log messages. One template is rare and one is mostly wildcards.
    template_counts = {
        "task <*> finished in <*> ms": 300,
        "shard <*> rebuilt in <*> ms": 8,
        "<*> refused the connection": 120,
        "moved <*> <*> <*>": 40,
        "disk controller is on fire": 1,
        "": 1,
    }
    rng, template_by_message = random.Random(2), {}
    for template, count in template_counts.items():
        for _ in range(count):
            words = [
                f"v{rng.randrange(10**6)}" if w == "<*>" else w
                for w in template.split()
            ]
            template_by_message[" ".join(words)] = template
    templates_df = templates.learn_templates(
        frame("message string", *[(text,) for text in template_by_message])
    )
    assert dict(templates_df.collect()) == template_by_message


def test_every_record_has_a_template_and_common_templates_cover_most_records(
    spark, data_dir
):
    report = logs.mine_log_templates(spark, data_dir).collect()
    messages = run_sql(f"WITH {PARSED_LINES} SELECT message FROM headers", data_dir)
    assert sum(row.records for row in report) == len(messages)
    assert sum(row.variants for row in report) == len(
        Counter(messages["message"].to_pylist())
    )
    counts_by_rarity = defaultdict(list)
    for row in report:
        counts_by_rarity[row.is_rare].append(row.records)
    assert len(counts_by_rarity[False]) < 40 and sum(
        counts_by_rarity[False]
    ) > 0.97 * len(messages)
    assert max(counts_by_rarity[True]) < min(counts_by_rarity[False])
