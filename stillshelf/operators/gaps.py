"""Compute the time between an actor's consecutive events and flag rapid clicks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from stillshelf.functions.dates import SECONDS_PER_DAY
from stillshelf.functions.numeric import all_not_null

RAPID_SECONDS = 5
_SALT_BUCKETS_PER_TIMESTAMP = 256


def with_previous_time(
    events: DataFrame,
    actor: Sequence[str],
    time: str,
    tiebreak: str,
    slice_seconds: int = 900,
) -> DataFrame:
    """Add ``previous_ts``, the timestamp of the actor's previous event, or null for the first.

    An actor with a null in any column is unknown, and its events have no predecessor.

    One account can dominate a log, so events are sorted within time slices to limit skew. Only the
    first event of each slice enters the per-actor window, to look up when the previous slice ended.
    A bulk load can also give any number of events the same timestamp, so events are salted. All but
    the first in a salt bucket follow an event with the same timestamp and skip the per-slice sort.
    """
    event_micros = unix_micros(time)
    slice_micros = slice_seconds * 1_000_000
    salt = pmod(xxhash64(tiebreak), lit(_SALT_BUCKETS_PER_TIMESTAMP))
    salt_window = Window.partitionBy(*actor, time, "_lot").orderBy(tiebreak)
    slice_window = Window.partitionBy(*actor, "_slice", "_lot").orderBy(time, tiebreak)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_ts = when(isnull("_lot"), lag(time).over(slice_window)).otherwise(
        col(time)
    )
    sliced_df = (
        events.withColumns(
            {
                "_slice": event_micros - pmod(event_micros, lit(slice_micros)),
                "_lot": salt,
            }
        )
        .withColumn("_lot", when(row_number().over(salt_window) > 1, col("_lot")))
        .withColumns(
            {
                "previous_ts": previous_ts,
                "_slice_end": F.max(time).over(full_slice_window),
            }
        )
    )
    rest_of_slice_df = sliced_df.filter(isnotnull("previous_ts"))
    first_in_slice_df = sliced_df.filter(isnull("previous_ts")).withColumn(
        "previous_ts",
        lag("_slice_end").over(Window.partitionBy(*actor).orderBy(time, tiebreak)),
    )
    return (
        rest_of_slice_df.unionByName(first_in_slice_df)
        .withColumn("previous_ts", when(all_not_null(actor), col("previous_ts")))
        .drop("_slice", "_lot", "_slice_end")
    )


def with_previous_time_single_sort(
    events: DataFrame, actor: Sequence[str], time: str, tiebreak: str
) -> DataFrame:
    """Like ``with_previous_time``, but with one sort. Each actor's events must fit in one task."""
    previous_ts = lag(time).over(Window.partitionBy(*actor).orderBy(time, tiebreak))
    return events.withColumn("previous_ts", when(all_not_null(actor), previous_ts))


def gap_micros(time: str) -> Column:
    """Return the microseconds elapsed from ``previous_ts`` to ``time``."""
    return unix_micros(time) - unix_micros("previous_ts")


def is_rapid(
    gap_us: Column, max_seconds: int = RAPID_SECONDS, ignore_days: bool = True
) -> Column:
    """Return whether a gap, truncated to seconds, is at most ``max_seconds``; false if it is null.

    The published cutoffs have always excluded whole days from the gap, so one day and two seconds
    counts as two seconds. Pass ``ignore_days=False`` to test the actual elapsed time.
    """
    gap_seconds = call_function("div", gap_us, lit(1_000_000))
    if ignore_days:
        gap_seconds %= SECONDS_PER_DAY
    return gap_us.isNotNull() & (gap_seconds <= max_seconds)
