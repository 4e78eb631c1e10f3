"""Predict backup duration from backup type, input size and database.

The model fits a log-log regression of duration on size for each type, plus a per-database offset for
storage speed. Coefficients and offsets are computed with plain aggregations. The offsets stay in a
DataFrame because there is one per database.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import timestamp_lit, seconds_between
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.protection.backups import current_jobs
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.sources.schemas import BACKUP_JOB_KEY

# Pseudo-count that shrinks slopes and offsets towards 0, stabilizing estimates based on few jobs.
PRIOR_JOB_COUNT = 1.0


def get_timed_backups(backup_jobs: DataFrame) -> DataFrame:
    """Return completed jobs with positive input size and duration, with the duration as `actual_s`."""
    is_valid = (
        (F.col("status") == "COMPLETED")
        & (F.col("input_bytes") > 0)
        & (F.col("end_time") > F.col("start_time"))
    )
    duration = seconds_between(F.col("start_time"), F.col("end_time")).alias("actual_s")
    jobs = current_jobs(backup_jobs).filter(is_valid)
    return jobs.select(
        *BACKUP_JOB_KEY, "input_type", "input_bytes", "start_time", duration
    )


def _join_regression_params(jobs: DataFrame, params: DataFrame) -> DataFrame:
    """Add the coefficients and median for each job's type, falling back to the global fit for unknown types."""
    global_params = params.filter(F.col("input_type").isNull()).first()
    joined = lookup_join(jobs, params, ["input_type"], ["db_id", "input_bytes"], "left")
    filled = joined.fillna(
        {name: global_params[name] for name in ("intercept", "slope", "median_s")}
    )
    return filled.withColumn(
        "on_line", F.col("intercept") + F.col("slope") * F.log("input_bytes")
    )


class DurationModel(NamedTuple):
    """Regression parameters per input type (`lines`, null type for the global fit) and database offsets (`shifts`)."""

    lines: DataFrame
    shifts: DataFrame

    @classmethod
    def train(cls, jobs: DataFrame) -> Self:
        log_size = F.log("input_bytes")
        log_duration = F.log("actual_s")
        slope = coalesce_zero(
            F.regr_sxy(log_duration, log_size)
            / (F.regr_sxx(log_duration, log_size) + PRIOR_JOB_COUNT)
        )
        agg_exprs = [
            coalesce_zero(F.avg(log_duration) - slope * F.avg(log_size)).alias(
                "intercept"
            ),
            slope.alias("slope"),
            F.coalesce(F.percentile_approx("actual_s", 0.5), F.lit(1.0)).alias(
                "median_s"
            ),
        ]
        by_type = (
            jobs.filter(F.col("input_type").isNotNull())
            .groupBy("input_type")
            .agg(*agg_exprs)
        )
        params = checkpoint_dataframe(
            by_type.unionByName(jobs.agg(*agg_exprs), allowMissingColumns=True)
        )
        # Slow storage has the same effect as a larger input, so the offset is weighted by the type's slope.
        weight = F.col("slope")
        offset = F.sum(weight * (log_duration - F.col("on_line"))) / (
            F.sum(weight * weight) + PRIOR_JOB_COUNT
        )
        return cls(
            params,
            _join_regression_params(jobs, params)
            .groupBy("db_id")
            .agg(offset.alias("shift")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(spark.read.parquet(f"{folder}/{field}") for field in cls._fields))

    def save(self, folder: str) -> None:
        write_tasks = (
            partial(df.write.parquet, f"{folder}/{field}")
            for field, df in self._asdict().items()
        )
        run_concurrently(self.lines.sparkSession, write_tasks)

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add `predicted_s` and the baseline `median_s`, using only `db_id`, `input_type` and `input_bytes`."""
        with_offsets = lookup_join(
            _join_regression_params(jobs, self.lines),
            self.shifts,
            ["db_id"],
            ["input_bytes"],
            "left",
        )
        predicted = F.exp(F.col("on_line") + F.col("slope") * coalesce_zero("shift"))
        return with_offsets.select(
            *jobs.columns, predicted.alias("predicted_s"), "median_s"
        )


def _mean_absolute_log_error(prediction_col: str) -> Column:
    return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("actual_s"))))


def backtest(backup_jobs: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on jobs started before `cutoff` and score the rest; save `model` and `metrics` in `folder`."""
    jobs = checkpoint_dataframe(get_timed_backups(backup_jobs))
    is_training = F.col("start_time") < timestamp_lit(cutoff)
    DurationModel.train(jobs.filter(is_training)).save(f"{folder}/model")
    scored = DurationModel.load(jobs.sparkSession, f"{folder}/model").predict(
        jobs.filter(~is_training)
    )
    scored.agg(
        F.count("*").alias("scored_jobs"),
        _mean_absolute_log_error("predicted_s").alias("model_log_error"),
        _mean_absolute_log_error("median_s").alias("median_log_error"),
    ).write.json(f"{folder}/metrics")
    return scored.select(*BACKUP_JOB_KEY, "input_type", "actual_s", "predicted_s")
