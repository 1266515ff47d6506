"""Incrementally update the outcome rates of all nine levels from deliveries of training rows."""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    timestamp_seconds,
    unix_date,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.dates import SECONDS_PER_DAY, week_start_date
from stillshelf.functions.notes import normalize_legacy_note
from stillshelf.operators import running_rates as running
from stillshelf.operators.dedup import first_per_key
from stillshelf.operators.joins import join_lookup, measure_bytes
from stillshelf.operators.merge import DatedTable, build_value_filter
from stillshelf.operators.rates import LEVELS, level_key
from stillshelf.plans.features import (
    HISTORY_DAYS,
    ROW_KEY,
    SNAPSHOTS_TABLE,
    answer_sort_order,
    clean_rows,
    is_trainable,
    stage_snapshots,
    with_rate_features,
)
from stillshelf.plans.training import TEST_COLUMNS, TrainingOptions, run_training
from stillshelf.sources.inputs import nans_as_nulls, read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import TRAINING_ROWS
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.sources.tables import StagedWrite

# Deadlines for the replayed deliveries: the training time on three consecutive Sundays.
DEADLINES = tuple(
    datetime(2024, 4, 21, 16, tzinfo=UTC) + timedelta(weeks=n) for n in range(3)
)


class RateStore:
    """The ``outcome_rates`` table and its incremental state: counted rows, daily counts and totals."""

    def __init__(self, outputs: Outputs):
        def weekly_table(name: str, *sort_columns: str) -> DatedTable:
            date_col = col("run_date")
            return DatedTable.weekly(
                outputs.spark, outputs.path(name), date_col, sort_columns
            )

        self.rates = weekly_table("outcome_rates", "level", "run_date")
        self._rows = weekly_table("state/rates/rows", "run_date", "club_nbr")
        self._counts = weekly_table("state/rates/daily_counts", "run_date")
        self._totals = outputs.table("state/rates/totals")
        self._snapshots = outputs.table(SNAPSHOTS_TABLE)
        self._journal = outputs.rate_deliveries

    def finished(self) -> list[int]:
        """Return the numbers of the merged deliveries, in merge order."""
        return self._totals.notes().get("deliveries", [])

    def read(self) -> DataFrame:
        """Read the stored rates; ``changed_in`` is the delivery that last changed each row."""
        key = ["level", level_key().alias("level_key"), "run_date"]
        return self.rates.read().select(*key, *running.VALUES, "changed_in")

    def training_rows(self) -> DataFrame:
        """Read the stored raw rows, which after cleaning equal the cleaned union of all deliveries."""
        return self._rows.read()

    def features(self) -> DataFrame:
        """Build the feature table for all delivered rows without recomputing any rates."""
        return with_rate_features(
            materialize(clean_rows(self.training_rows())), self.rates.read()
        )

    def merge(self, delivery: DataFrame, number: int) -> None:
        """Merge a delivery, unless its ``number`` is already recorded, and refresh the snapshots.

        The four tables are published in one release, so an interrupted merge is all-or-nothing.
        """
        self._journal.roll_forward()
        if number not in self.finished():
            with scratch_scope():
                self._journal.publish(self._stage(delivery, number), delivery=number)
        if (last_release := self._journal.latest()) and "delivery" in last_release[
            "notes"
        ]:
            self._journal.publish(
                stage_snapshots(self._newest_rates(), self._snapshots.path)
            )

    def _stage(self, delivery: DataFrame, number: int) -> list[StagedWrite]:
        rows = nans_as_nulls(delivery.select(*TRAINING_ROWS.names)).filter(
            is_trainable()
        )
        rows = materialize(first_per_key(rows, ROW_KEY, answer_sort_order()))
        days = [row.run_date for row in rows.select("run_date").distinct().collect()]
        # The window start only moves forward, so expired data is never needed again.
        old_start = date.fromisoformat(
            self._totals.notes().get("window_start", str(date.min))
        )
        start = max(
            [old_start, *(day - timedelta(days=HISTORY_DAYS - 1) for day in days)]
        )
        in_window = col("run_date") >= lit(str(start)).cast("date")

        row_changes = self._turnover(rows.filter(in_window), days)
        note = normalize_legacy_note(col("event_note"))
        deltas = materialize(
            running.daily_count_deltas(row_changes.withColumn("event_note", note))
        )
        delta_weeks = self._counts.dates_of(deltas)
        stored_weeks = self._counts.dates()
        expired_weeks = {
            week
            for week in stored_weeks | self._rows.dates()
            if week < week_start_date(start)
        }
        trimmed_weeks = (
            {week for week in stored_weeks if week < start}
            if start > old_start
            else set()
        )
        first_changed = min(delta_weeks | trimmed_weeks, default=date.max)
        recount_weeks = (delta_weeks | trimmed_weeks) - expired_weeks
        rate_weeks = {
            week for week in stored_weeks | delta_weeks if week >= first_changed
        } - expired_weeks

        def read_counts(weeks: set[date]) -> DataFrame:
            return self._counts.together_with(deltas, weeks).filter(in_window)

        totals, old_rates = [deltas], None
        if self._totals.exists():
            expired_counts = self._counts.read(trimmed_weeks).filter(~in_window)
            totals += [self._totals.read(), running.negate_counts(expired_counts)]
            old_rates = self.rates.read(rate_weeks)
        totals = materialize(running.sum_counts(totals))
        rates = running.compute_incremental_rates(
            totals, [read_counts(rate_weeks)], old_rates, number
        )
        counts = (
            running.sum_counts([read_counts(recount_weeks)], "run_date")
            if stored_weeks
            else deltas
        )
        progress = {
            "deliveries": [*self.finished(), number],
            "window_start": str(start),
        }
        return run_concurrently(
            rows.sparkSession,
            partial(
                self._rows.stage,
                row_changes.filter(col("sign") > 0).drop("sign"),
                (),
                expired_weeks,
            ),
            partial(self._counts.stage, counts, recount_weeks, expired_weeks),
            partial(self.rates.stage, rates, rate_weeks, expired_weeks),
            partial(self._totals.stage, totals, **progress),
        )

    def _turnover(self, rows: DataFrame, days: list[date]) -> DataFrame:
        """Return new rows that survive deduplication (``sign`` 1) and the rows they supersede (-1).

        Superseded rows stay in storage to avoid rewriting files; deduplication always drops them.
        """
        incoming = rows.withColumn("sign", lit(1))
        if not self._rows.stored.exists():
            return incoming
        prefilter = col("run_date").isin(days) & build_value_filter(rows, "club_nbr")
        stored = self._rows.read(set(map(week_start_date, days))).filter(prefilter)
        matched = stored.join(rows, list(ROW_KEY), "left_semi")
        current = first_per_key(matched, ROW_KEY, answer_sort_order()).withColumn(
            "sign", lit(-1)
        )
        row_num = row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(*answer_sort_order(), "sign")
        )
        ranked = incoming.unionByName(current).withColumn("wins", row_num == 1)
        return materialize(ranked.filter(col("wins") == (col("sign") > 0)).drop("wins"))

    def _newest_rates(self) -> DataFrame:
        """Read the last week's rates if they cover every level, otherwise all stored rates."""
        last_week = self.rates.read(sorted(self.rates.dates())[-1:])
        has_all_levels = last_week.select("level").distinct().count() == len(LEVELS)
        return last_week if has_all_levels else self.rates.read()


def update_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    number: int,
    table: str = "training_rows",
) -> DataFrame:
    """Merge one delivery of training rows into ``outcome_rates``, and refresh the snapshots."""
    store = RateStore(Outputs(spark, output_dir))
    store.merge(read_input(spark, data_dir, table, TRAINING_ROWS), number)
    return store.read()


def train_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    options: TrainingOptions = TrainingOptions(),
    run_id: str | None = None,
) -> DataFrame:
    """Run the training job on the deliveries merged so far, using the stored rates.

    The training table is not read. Returns the scored test rows.
    """
    outputs = Outputs(spark, output_dir)
    store = RateStore(outputs)
    run_id = run_id or uuid.uuid4().hex
    rows = store.training_rows()
    rates = store.rates.read()
    run = run_training(rows, data_dir, outputs, options, run_id, rates)
    return run.scored.select(*TEST_COLUMNS)


def with_delivery_number(
    rows: DataFrame, arrivals: DataFrame, deadlines: Sequence[datetime]
) -> DataFrame:
    """Add ``delivery``, the 1-based index of the first deadline by which a row was available.

    Rows that miss every deadline get ``len(deadlines) + 1``. A row is available from its earliest
    ``arrived_ts``, falling back to ``event_ts`` and then to two days after ``run_date``.
    """
    first_arrivals = materialize(
        arrivals.groupBy("log_id").agg(F.min("arrived_ts").alias("arrived_ts"))
    )
    fallback_ts = timestamp_seconds(
        (unix_date("run_date").cast("bigint") + 2) * SECONDS_PER_DAY
    )
    available_ts = coalesce("arrived_ts", "event_ts", fallback_ts)
    delivery = sum(
        ((available_ts > deadline).cast("int") for deadline in deadlines), lit(1)
    )
    joined = join_lookup(
        rows, first_arrivals, ["log_id"], measure_bytes(first_arrivals)
    )
    return joined.select(*rows.columns, delivery.alias("delivery"))


def incremental_rates_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadlines: Sequence[datetime] = DEADLINES,
) -> DataFrame:
    """Merge the training rows in arrival order: one delivery per deadline, then late arrivals.

    Returns the stored rates, which match a full recomputation. A restart resumes from the first
    delivery that has not been merged.
    """
    store = RateStore(Outputs(spark, output_dir))
    rows = read_input(spark, data_dir, "training_rows")
    arrivals = read_input(spark, data_dir, "training_arrivals")
    with scratch_scope():
        deliveries = materialize(
            with_delivery_number(rows, arrivals, deadlines), per="delivery"
        )
        for number in range(1, len(deadlines) + 2):
            store.merge(deliveries.filter(col("delivery") == number), number)
    return store.read()


def incremental_feature_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadlines: Sequence[datetime] = DEADLINES,
) -> DataFrame:
    """Merge pending deliveries, then write ``features`` using only the stored rows and rates."""
    outputs = Outputs(spark, output_dir)
    incremental_rates_job(spark, data_dir, outputs.root, deadlines)
    with scratch_scope():
        return outputs.table("features").replace(RateStore(outputs).features())
