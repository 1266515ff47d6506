"""Leakage-free outcome rates per key, computed from staff responses before each row's date.

All nine grouping levels are computed in one scan. Rows are pre-aggregated per key and day before
any shuffle, so the running totals process one row per day even for the hottest key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    try_divide,
    when,
)

from stillshelf.functions.notes import class_counts
from stillshelf.functions.numeric import all_not_null, round_half_even
from stillshelf.operators.joins import Lookup, join_lookups, estimate_row_bytes
from stillshelf.outcomes import RATE_CLASSES
from stillshelf.session import limit_codegen_fields
from stillshelf.sources.scratch import materialize

Levels = Mapping[str, Sequence[str]]

# Maps each grouping level to its key columns.
LEVELS = {
    "mkt": ("mkt",),
    "reg": ("reg",),
    "club_nbr": ("club_nbr",),
    "cat": ("cat",),
    "item_nbr": ("item_nbr",),
    "club_nbr_cat": ("club_nbr", "cat"),
    "state_cat": ("state", "cat"),
    "mkt_cat": ("mkt", "cat"),
    "reg_cat": ("reg", "cat"),
}
RATES = tuple(f"{slug}_tpr" for slug in RATE_CLASSES)
RATE_FEATURES = tuple(f"{level}_{rate}" for level in LEVELS for rate in RATES)
RATE_DECIMALS = 3


def key_columns(levels: Levels = LEVELS) -> list[str]:
    """Return the distinct grouping columns across all levels."""
    return list(dict.fromkeys(name for key in levels.values() for name in key))


def level_key(levels: Levels = LEVELS) -> Column:
    """Return the key of a counts or rates row as a ``|``-delimited string."""
    return coalesce(
        *(
            when(col("level") == level, concat_ws("|", *key))
            for level, key in levels.items()
        )
    )


def aggregate_by_level_and_day(
    df: DataFrame, aggregates: Sequence[Column], levels: Levels = LEVELS
) -> DataFrame:
    """Compute ``aggregates`` per ``level``, key and ``run_date``.

    Each level's key columns keep their types; key columns outside that level are null.
    """
    key_cols = key_columns(levels)

    def is_level(key: Sequence[str]) -> Column:
        # Spark's grouping ID is a bitmask of the columns excluded from the grouping set.
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(key_cols)) if name not in key
        )
        return (col("level") == grouping_id) & all_not_null(key)

    grouping_sets = [["run_date", *key] for key in levels.values()]
    grouped = df.groupingSets(grouping_sets, "run_date", *key_cols)
    aggregated_df = grouped.agg(F.grouping_id().alias("level"), *aggregates)
    level_name = coalesce(
        *(when(is_level(key), level) for level, key in levels.items())
    )
    return aggregated_df.withColumn("level", level_name).filter(isnotnull("level"))


def daily_counts(df: DataFrame, levels: Levels = LEVELS) -> DataFrame:
    """Count ``n_logged`` (responses with an ID) and ``n_<slug>`` per level, key and run date."""
    count_exprs = [count("log_id").alias("n_logged"), *class_counts(col("event_note"))]
    return aggregate_by_level_and_day(df, count_exprs, levels)


def rate_of_prior_count(count_col: str) -> Column:
    """Divide ``count_col`` by ``prior_count`` and round; return null if ``prior_count`` is 0."""
    return round_half_even(try_divide(count_col, "prior_count"), RATE_DECIMALS)


def prior_rates(df: DataFrame, levels: Levels = LEVELS) -> DataFrame:
    """Compute each class's share of earlier responses per ``level``, key and ``run_date``.

    The denominator is ``prior_count``, the number of earlier responses with an ID, and rates are
    null if it is 0. No row is returned for a key's first date.
    """
    prior_window = (
        Window.partitionBy("level", *key_columns(levels))
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = daily_counts(df, levels).select(
        "level",
        *key_columns(levels),
        "run_date",
        F.sum("n_logged").over(prior_window).alias("prior_count"),
        *(
            F.sum(f"n_{slug}").over(prior_window).alias(f"{slug}_tpr")
            for slug in RATE_CLASSES
        ),
    )
    with_history_df = totals_df.filter(isnotnull("prior_count"))
    return with_history_df.withColumns(
        {rate: rate_of_prior_count(rate) for rate in RATES}
    )


def stored_rates(df: DataFrame) -> DataFrame:
    """Materialize the prior rates partitioned by level, so each join reads only its partition."""
    return materialize(prior_rates(df), per="level")


def latest_rates(rates_df: DataFrame) -> DataFrame:
    """Return the rates for each level's latest ``run_date``."""
    latest_dates_df = rates_df.groupBy("level").agg(F.max("run_date").alias("run_date"))
    return rates_df.join(broadcast(latest_dates_df), ["level", "run_date"], "left_semi")


def _measure_level_bytes(rates_df: DataFrame, levels: Levels) -> dict[str, int]:
    """Measure the size in bytes of each level's rates in a single pass."""
    row_size_exprs = [
        when(
            col("level") == level,
            estimate_row_bytes(rates_df.select(*key, "run_date", *RATES)),
        )
        for level, key in levels.items()
    ]
    level_sizes = (
        rates_df.groupBy("level").agg(F.sum(coalesce(*row_size_exprs))).collect()
    )
    return {level: dict(level_sizes).get(level, 0) for level in levels}


def attach_rates(
    df: DataFrame,
    rates_df: DataFrame,
    same_day: bool,
    missing: float | None = None,
    levels: Levels = LEVELS,
) -> DataFrame:
    """Add the ``<level>_<slug>_tpr`` columns from materialized rates, defaulting to ``missing``.

    With ``same_day``, the join key includes ``run_date``; otherwise ``rates_df`` must have one row
    per key. Among levels too large to broadcast, those keyed by store share one shuffle of ``df``,
    as do those keyed by category.
    """
    limit_codegen_fields(df.sparkSession)
    # An array counts as one field, so one per level keeps the joins within whole-stage codegen.
    default_rate = lit(missing).cast("double")
    rates_array = array(*(coalesce(rate, default_rate) for rate in RATES))
    default_array = array_repeat(default_rate, len(RATES))

    lookups = []
    for level, size in _measure_level_bytes(rates_df, levels).items():
        join_key = (*levels[level], "run_date") if same_day else tuple(levels[level])
        lookup_df = rates_df.filter(col("level") == level).select(
            *join_key, rates_array.alias(f"_{level}")
        )
        lookups.append(Lookup(lookup_df, join_key, size))
    enriched_df = join_lookups(df, lookups)

    filled_arrays = {
        f"_{level}": coalesce(f"_{level}", default_array) for level in levels
    }
    feature_cols = [
        get(f"_{level}", index).alias(f"{level}_{rate}")
        for level in levels
        for index, rate in enumerate(RATES)
    ]
    return enriched_df.withColumns(filled_arrays).select(*df.columns, *feature_cols)
