"""Predict the probability that a scheduler run fails from its job's earlier runs.

Failures tend to be consecutive and some jobs fail more often than others, so a logistic regression
on the last outcome and the job's failure history works well.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import timestamp_lit
from fleetvitals.operators.common.series import Fold, aggregate_earlier_rows
from fleetvitals.operators.scheduler.runs import has_failed
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.sources.schemas import JOB_RUN_KEY, SCHEDULER_JOB_KEY

JOB_HISTORY_COLUMNS = ("runs", "failures", "last_failed")
# Predicted probabilities are clipped so that they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6


def with_job_history(job_runs: DataFrame) -> DataFrame:
    """Return failed and succeeded runs with their job's `runs`, `failures` and last outcome strictly before each."""
    finished = job_runs.filter(F.col("status").isin("FAILED", "SUCCEEDED"))
    runs = finished.select(
        *SCHEDULER_JOB_KEY, "log_id", "log_date", has_failed().alias("failed")
    ).distinct()
    outcomes = runs.groupBy(*SCHEDULER_JOB_KEY, "log_date").agg(
        F.count("*").alias("ended"), F.count_if("failed").alias("ended_badly")
    )
    # Sort outcomes after runs with the same timestamp, so a run's own or a simultaneous outcome cannot leak in.
    timeline = aggregate_earlier_rows(
        runs.unionByName(outcomes, allowMissingColumns=True),
        SCHEDULER_JOB_KEY,
        "log_date",
        ties=[F.asc_nulls_last("log_id")],
        runs=Fold(F.sum, F.col("ended")),
        failures=Fold(F.sum, F.col("ended_badly")),
        last_end=Fold(F.max, F.when(F.col("ended") > 0, F.col("log_date"))),
        last_failure=Fold(F.max, F.when(F.col("ended_badly") > 0, F.col("log_date"))),
    )
    return timeline.filter(F.col("log_id").isNotNull()).select(
        *JOB_RUN_KEY,
        "log_date",
        "failed",
        coalesce_zero("runs").alias("runs"),
        coalesce_zero("failures").alias("failures"),
        F.when(F.col("last_failure") == F.col("last_end"), 1)
        .otherwise(0)
        .alias("last_failed"),
    )


def _build_feature_vector() -> Column:
    runs, failures, last_failed = map(F.col, JOB_HISTORY_COLUMNS)
    log_odds = F.log((failures + 0.5) / (runs - failures + 2.0))
    return array_to_vector(
        F.array(log_odds, last_failed, last_failed * log_odds, F.log1p(runs))
    ).alias("features")


def train(history: DataFrame) -> LogisticRegressionModel:
    """Fit on runs with their job history. Runs with identical features and label become one weighted example."""
    # Add one failure and one success with no job history, so the fit is defined even if a class is missing.
    prior = history.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in JOB_HISTORY_COLUMNS),
        (F.col("id") == 1).alias("failed"),
    )
    counts = (
        history.select(*prior.columns)
        .unionByName(prior)
        .groupBy(*prior.columns)
        .count()
    )
    examples = checkpoint_dataframe(
        counts.select(
            _build_feature_vector(),
            F.col("failed").cast("double").alias("label"),
            "count",
        )
    )
    return LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(examples)


def predict(model: LogisticRegressionModel, runs: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    scored = model.transform(runs.select("*", _build_feature_vector()))
    return scored.select(
        *JOB_RUN_KEY, "log_date", "failed", clipped.alias("fail_probability")
    )


def _log_loss(probability: Column) -> Column:
    return F.avg(
        -F.log(F.when(F.col("failed"), probability).otherwise(1 - probability))
    )


def backtest(job_runs: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on runs before `cutoff` and score the rest; save `model` and `metrics` in the new `folder`."""
    runs = checkpoint_dataframe(with_job_history(job_runs))
    is_training = F.col("log_date") < timestamp_lit(cutoff)
    train(runs.filter(is_training)).save(f"{folder}/model")
    scored = predict(
        LogisticRegressionModel.load(f"{folder}/model"), runs.filter(~is_training)
    )
    training_runs, failure_rate = (
        runs.filter(is_training)
        .agg(F.count("*"), F.avg(F.col("failed").cast("int")))
        .first()
    )
    baseline = min(
        max(0.5 if failure_rate is None else failure_rate, MIN_PROBABILITY),
        1 - MIN_PROBABILITY,
    )
    scored.agg(
        F.lit(training_runs).alias("training_runs"),
        F.count("*").alias("scored_runs"),
        _log_loss(F.col("fail_probability")).alias("model_log_loss"),
        _log_loss(F.lit(baseline)).alias("constant_log_loss"),
    ).write.json(f"{folder}/metrics")
    return scored
