"""Backfill missed weeks of the schedule: cutoffs on Fridays, retraining on Sundays."""

from datetime import date, datetime, time, timedelta
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, date_add, when

from stillshelf.functions.dates import CHAIN_TIME_ZONE
from stillshelf.operators.registry import (
    ACCEPTED,
    PRODUCTION,
    PROMOTED,
    REJECTED,
    latest_version_in_stage,
)
from stillshelf.plans.cutoffs import calibrate_cutoffs, scheduled_time, weekly_dates
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.plans.promotion import read_current_registry
from stillshelf.plans.publishing import read_current_cutoffs
from stillshelf.plans.training import TrainingOptions, run_training
from stillshelf.sources.inputs import has_input, read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import ARRIVALS, WEEKLY_JOURNAL
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.sources.tables import create_small_df

_FRIDAY = 4
_TRAINING_TIME = time(11)
_ARRIVAL_TABLES = {
    "action_log": "action_arrivals",
    "training_rows": "training_arrivals",
}


def _training_time(sunday: date) -> datetime:
    return datetime.combine(sunday, _TRAINING_TIME, ZoneInfo(CHAIN_TIME_ZONE))


def is_known_at_training(sunday: date) -> Column:
    """Return whether a row's answer was available at that Sunday's scheduled training time.

    An answer with no timestamp is treated as available at the end of its logged date or, if that
    is also missing, at the end of the day after ``run_date``.
    """
    training_ts = _training_time(sunday)
    answer_date = coalesce("central_dt", date_add("run_date", 1))
    return (col("run_date") < sunday) & coalesce(
        col("event_ts") < training_ts, answer_date < sunday
    )


def read_input_as_of(
    spark: SparkSession, data_dir: str, name: str, as_of_ts: datetime
) -> DataFrame:
    """Read an input table, excluding rows that first arrived at or after ``as_of_ts``.

    Rows with no arrival record are treated as on time, as are all rows if there is no arrivals table.
    """
    df = read_input(spark, data_dir, name)
    if not has_input(spark, data_dir, _ARRIVAL_TABLES[name]):
        return df
    arrivals_df = read_input(spark, data_dir, _ARRIVAL_TABLES[name], ARRIVALS)
    first_arrivals_df = arrivals_df.groupBy("log_id").agg(
        F.min("arrived_ts").alias("arrived_ts")
    )
    return df.join(
        first_arrivals_df.filter(col("arrived_ts") >= as_of_ts), "log_id", "left_anti"
    )


def _summarize_cutoff_changes(
    before_df: DataFrame, after_df: DataFrame
) -> dict[str, Any]:
    """Summarize the published cutoffs after a step, and count stores with new or changed cutoffs."""
    stats_df = after_df.agg(
        count("*").alias("published_stores"),
        count("nosales_club_thresh").alias("nosales_cutoffs"),
        avg("nosales_club_thresh").alias("mean_nosales_cutoff"),
        avg("cancelled_club_thresh").alias("mean_cancelled_cutoff"),
    )
    return stats_df.first().asDict() | {
        "changed_stores": after_df.exceptAll(before_df).count()
    }


def _get_model_versions(
    data_dir: str, outputs: Outputs, name: str, run_id: str | None
) -> dict[str, Any]:
    """Return a model's serving version and the version registered for ``run_id``."""
    versions_df = (
        read_current_registry(outputs, data_dir)
        .filter(col("name") == name)
        .agg(
            latest_version_in_stage(PRODUCTION)["version"].alias("serving_version"),
            F.max(when(col("run_id") == run_id, col("version"))).alias(
                "registered_version"
            ),
        )
    )
    return versions_df.first().asDict()


def _run_cutoff_step(
    data_dir: str, outputs: Outputs, options: TrainingOptions, day: date
) -> dict[str, Any]:
    log_df = read_input_as_of(
        outputs.spark, data_dir, "action_log", scheduled_time(day)
    )
    outputs.published_cutoffs.replace(
        calibrate_cutoffs(log_df, data_dir, outputs, day), as_of=day.isoformat()
    )
    return {"step": "cutoffs"} | _get_model_versions(
        data_dir, outputs, options.model_name, run_id=None
    )


def _run_training_step(
    data_dir: str, outputs: Outputs, options: TrainingOptions, day: date
) -> dict[str, Any]:
    arrived_df = read_input_as_of(
        outputs.spark, data_dir, "training_rows", _training_time(day)
    )
    training_df = arrived_df.filter(is_known_at_training(day))
    run_id = f"{options.model_name}-{day}"
    run = run_training(training_df, data_dir, outputs, options, run_id)
    versions = _get_model_versions(data_dir, outputs, options.model_name, run_id)
    if versions["registered_version"] is None:
        decision = REJECTED
    elif versions["registered_version"] == versions["serving_version"]:
        decision = PROMOTED
    else:
        decision = ACCEPTED
    return {"step": "training", "stack_auc": run.auc, "decision": decision} | versions


def weekly_cycle_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = DEFAULT_JOB_DATE - timedelta(weeks=2),
    last: date = DEFAULT_JOB_DATE - timedelta(weeks=1),
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Replay the weekly cycle for each Friday from ``first`` to ``last`` on point-in-time data.

    Each step starts from the previous step's cutoffs and registry, and ends by writing an entry to
    ``weekly_journal``, which is returned. A restart resumes at the first step with no entry.
    """
    if first.weekday() != _FRIDAY:
        raise ValueError(
            f"a week of the schedule starts on a Friday, which {first} is not"
        )
    outputs = Outputs(spark, output_dir)
    journal = outputs.sliced("weekly_journal", "step_date")

    for friday in weekly_dates(first, last):
        for day, run_step in (
            (friday, _run_cutoff_step),
            (friday + timedelta(days=2), _run_training_step),
        ):
            completed_dates = journal.slices()
            if str(day) in completed_dates:
                continue
            if completed_dates and str(day) < max(completed_dates):
                raise ValueError(
                    f"replaying {day} would undo the later step of {max(completed_dates)}"
                )
            with scratch_scope():
                before_df = materialize(read_current_cutoffs(outputs, data_dir))
                entry = {"step_date": day} | run_step(data_dir, outputs, options, day)
                entry |= _summarize_cutoff_changes(
                    before_df, outputs.published_cutoffs.read()
                )
            row = tuple(entry.get(name) for name in WEEKLY_JOURNAL.names)
            journal.replace_slices(create_small_df(spark, [row], WEEKLY_JOURNAL))
    return journal.read()
