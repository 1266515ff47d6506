"""Incrementally update the daily outcome counts from training row deliveries, including late data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, isnotnull, lit, trunc

from stillshelf.functions.dates import week_start_date
from stillshelf.functions.notes import class_counts, normalize_legacy_note
from stillshelf.operators.merge import DatedTable
from stillshelf.plans.features import HISTORY_DAYS, deduplicate_answers, is_trainable
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs


def _count_outcomes(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(isnotnull("cat"))
        .groupBy("club_nbr", "cat", "run_date")
        .agg(
            count("log_id").alias("n_logged"),
            *class_counts(normalize_legacy_note(col("event_note"))),
        )
    )


def outcome_counts_table(outputs: Outputs) -> DatedTable:
    """Return the table of outcome counts per store, category and day in the training window."""
    return DatedTable.weekly(
        outputs.spark, outputs.path("outcome_counts"), col("run_date")
    )


def merge_delivery(delivery: DataFrame, name: str, outputs: Outputs) -> None:
    """Upsert one delivery into ``outcome_counts``, skipping it if ``name`` was already processed.

    A late-arriving row can supersede the one counted for its store, item and day, so the
    deduplicated rows are persisted as state. Only the affected weekly partitions are merged and
    re-aggregated. The delivery name is committed atomically with the counts, so a merge that fails
    before that commit is safe to retry.
    """
    state_table = DatedTable.weekly(
        outputs.spark, outputs.path("state/counted_rows"), col("run_date")
    )
    counts_table = outcome_counts_table(outputs)
    checkpoint = counts_table.stored.notes()
    processed_deliveries = checkpoint.get("deliveries", [])
    if name in processed_deliveries:
        return

    trainable_df = delivery.filter(is_trainable())
    run_dates = [
        row.run_date for row in trainable_df.select("run_date").distinct().collect()
    ]
    # The window start only moves forward. It is None until a row has been counted.
    previous_start = checkpoint.get("window_start") and date.fromisoformat(
        checkpoint["window_start"]
    )
    candidate_starts = [
        previous_start,
        *(day - timedelta(days=HISTORY_DAYS - 1) for day in run_dates),
    ]
    window_start = max(filter(None, candidate_starts), default=None)
    affected_weeks = {week_start_date(day) for day in run_dates if day >= window_start}
    if window_start != previous_start:
        affected_weeks.add(week_start_date(window_start))
    expired_weeks = {
        week
        for week in state_table.dates() | counts_table.dates()
        if window_start and week < week_start_date(window_start)
    }

    in_window_df = state_table.together_with(trainable_df, affected_weeks).filter(
        col("run_date") >= window_start
    )
    state_table.rewrite(
        deduplicate_answers(in_window_df), affected_weeks, expired_weeks
    )
    checkpoint = {
        "deliveries": [*processed_deliveries, name],
        "window_start": window_start and window_start.isoformat(),
    }
    counts_table.rewrite(
        _count_outcomes(state_table.read(affected_weeks)),
        affected_weeks,
        expired_weeks,
        **checkpoint,
    )


def outcome_counts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the training rows in quarterly batches by answer date, with null dates last.

    Returns the outcome counts, which match a full recompute over all cleaned rows.
    """
    outputs = Outputs(spark, output_dir)
    training_df = read_input(spark, data_dir, "training_rows")
    answer_date = col("central_dt")
    quarters_df = (
        training_df.filter(answer_date.isNotNull())
        .select(trunc(answer_date, "quarter"))
        .distinct()
    )
    for (quarter_start,) in sorted(quarters_df.collect()):
        in_quarter = (answer_date >= quarter_start) & (
            answer_date < add_months(lit(quarter_start), 3)
        )
        merge_delivery(
            training_df.filter(in_quarter), f"quarter from {quarter_start}", outputs
        )
    merge_delivery(training_df.filter(answer_date.isNull()), "undated", outputs)
    return outcome_counts_table(outputs).read()
