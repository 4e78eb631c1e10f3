"""Test that models beat their baselines on held-out data, avoid data leakage, and handle sparse training data."""

import json
from datetime import timedelta

import numpy as np
import pytest

from fleetvitals.models import job_failures
from fleetvitals.plans import defaults, models
from fleetvitals.specifications import load_specification
from tests.support import at, collect_sorted_rows, run_sql, table, write_tables


def read_saved_metrics(output_dir):
    (path,) = output_dir.glob("*/metrics/*.json")
    return json.loads(path.read_text())


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_failure_prediction_beats_constant_rate_baseline(spark, medium_fleet, tmp_path):
    sql = "SELECT DISTINCT *, status = 'FAILED' AS failed FROM job_runs WHERE status IN ('FAILED', 'SUCCEEDED')"
    runs = run_sql(medium_fleet, sql).to_pandas()
    train = runs[runs.log_date < defaults.JOB_TRAINING_END]
    holdout = runs[runs.log_date >= defaults.JOB_TRAINING_END]
    scored = (
        models.job_failure_prediction(spark, medium_fleet, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert len(scored) == len(holdout) == len(scored.merge(holdout))
    model_loss = log_loss(scored.failed, scored.fail_probability)
    baseline_loss = log_loss(scored.failed, train.failed.mean())
    assert model_loss < 0.9 * baseline_loss
    metrics = read_saved_metrics(tmp_path)
    assert (metrics["model_log_loss"], metrics["constant_log_loss"]) == pytest.approx(
        (model_loss, baseline_loss)
    )


def test_history_features_use_only_strictly_earlier_runs_of_same_job(spark):
    run_log = [
        (0, "FAILED"),
        (90, "SUCCEEDED"),
        (90, "SUCCEEDED"),
        (95, "STOPPED"),
        (200, "FAILED"),
    ]
    rows = [
        dict(log_id=n, log_date=at(minutes), status=status)
        for n, (minutes, status) in enumerate(run_log)
    ]
    runs = table(
        spark,
        "job_runs",
        *rows,
        *rows,
        dict(log_id=9, job_name="OTHER", log_date=at(300), status="FAILED"),
    )
    features = collect_sorted_rows(
        job_failures.with_job_history(runs), "log_id", *job_failures.JOB_HISTORY_COLUMNS
    )
    assert features == [
        (0, 0, 0, 0),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (4, 3, 1, 0),
        (9, 0, 0, 0),
    ]


@pytest.mark.parametrize("past_runs", [0, 50])
def test_failure_prediction_handles_training_data_without_failures(
    spark, tmp_path, past_runs
):
    train_rows = [
        dict(log_id=n, log_date=at(n, days=-5), status="SUCCEEDED")
        for n in range(past_runs)
    ]
    data_dir = write_tables(
        tmp_path, {"job_runs": [*train_rows, dict(log_id=99, status="FAILED")]}
    )
    [(probability,)] = collect_sorted_rows(
        models.job_failure_prediction(spark, data_dir), "fail_probability"
    )
    assert 0 < probability < 1


def test_backup_duration_model_beats_per_type_median_baseline(
    spark, medium_fleet, tmp_path
):
    sql = f"""SELECT db_id, session_recid, session_stamp, input_type, start_time, epoch(end_time - start_time) AS took
              FROM ({load_specification("current_backup_jobs")})
              WHERE status = 'COMPLETED' AND input_bytes > 0 AND end_time > start_time"""
    jobs = run_sql(medium_fleet, sql).to_pandas()
    train = jobs[jobs.start_time < defaults.BACKUP_TRAINING_END]
    scored = (
        models.backup_duration_model(spark, medium_fleet, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(jobs)
    )
    assert len(scored) == len(jobs) - len(train) and np.allclose(
        scored.actual_s, scored.took
    )
    medians = scored.input_type.map(train.groupby("input_type").took.median()).fillna(
        train.took.median()
    )
    model_error, baseline_error = (
        np.abs(np.log(pred / scored.took)).mean()
        for pred in (scored.predicted_s, medians)
    )
    assert model_error < 0.6 * baseline_error
    metrics = read_saved_metrics(tmp_path)
    assert (metrics["model_log_error"], metrics["median_log_error"]) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )


@pytest.mark.parametrize("past_jobs", [0, 1])
def test_backup_duration_model_handles_unseen_databases_and_types(
    spark, tmp_path, past_jobs
):
    def make_job(recid, start, **extra_fields):
        completion_fields = dict(
            status="COMPLETED", start_time=start, end_time=start + timedelta(seconds=60)
        )
        return dict(
            session_recid=recid,
            input_bytes=10**recid,
            **completion_fields,
            **extra_fields,
        )

    jobs = [make_job(1, at(days=-5), input_type="DB FULL")] * past_jobs + [
        make_job(18, at(), db_id=7, input_type="NEW"),
        make_job(0, at()),
    ]
    predictions = collect_sorted_rows(
        models.backup_duration_model(
            spark, write_tables(tmp_path, {"backup_jobs": jobs})
        ),
        "predicted_s",
    )
    assert predictions == [(pytest.approx(60 if past_jobs else 1),)] * 2


def validate_profile_clusters(spark, data_dir, output_dir):
    """Validate the clusters against profiles computed without Spark and return the fraction of unexplained variance."""
    samples = run_sql(
        data_dir,
        f"SELECT db_id, wait_class FROM ({load_specification('active_samples')})",
    ).to_pandas()
    counts = samples.groupby(["db_id", "wait_class"]).size().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        models.workload_clusters(spark, data_dir, str(output_dir))
        .toArrow()
        .to_pandas()
        .set_index("db_id")
        .sort_index()
    )
    assert list(actual.active_samples) == list(counts.sum(axis=1))
    assert list(actual.top_wait_class) == list(counts.idxmax(axis=1))
    assert set(actual.cluster_no) <= {0, 1, 2, 3}
    clusters = profiles.groupby(actual.cluster_no)
    assert np.allclose(
        actual.distance, np.linalg.norm(profiles - clusters.transform("mean"), axis=1)
    )
    for row in spark.read.parquet(f"{output_dir}/*/mean_profiles").collect():
        assert row.share == pytest.approx(
            clusters.mean().loc[row.cluster_no, row.wait_class]
        )
    return (actual.distance**2).sum() / (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("fleet", ["medium_fleet", "large_fleet", "odd_data"])
def test_clusters_explain_most_variance(spark, request, tmp_path, fleet):
    assert (
        validate_profile_clusters(spark, request.getfixturevalue(fleet), tmp_path)
        <= 0.35
    )


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    samples = [
        dict(db_id=db, sid=sid, wait_class="Commit")
        for db in (1, 2, 3)
        for sid in range(db)
    ]
    clusters_df = models.workload_clusters(
        spark, write_tables(tmp_path, {"session_samples": samples})
    )
    assert collect_sorted_rows(clusters_df, "cluster_no", "distance") == [(0, 0.0)] * 3


def test_clustering_uses_rare_wait_classes_among_many_frequent_ones(spark, tmp_path):
    # All databases have identical waits in 100 classes and differ only in three that are less frequent overall.
    waits = [
        (db, name)
        for db in range(30)
        for name in (*map(str, range(100)), *[f"light {db % 3}"] * 2)
    ]
    samples = [
        dict(db_id=db, sid=sid, wait_class=name) for sid, (db, name) in enumerate(waits)
    ]
    assert (
        validate_profile_clusters(
            spark,
            write_tables(tmp_path, {"session_samples": samples}),
            tmp_path / "out",
        )
        <= 0.35
    )
