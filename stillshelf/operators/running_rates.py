"""Incrementally update outcome rates from stored counts and the deltas of new rows.

Each key has a running total over all dates. The counts prior to a date are that total minus the
counts from that date onward, so dates before the earliest changed one never need to be read.
"""

import sys
from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from stillshelf.operators.rates import (
    RATE_DECIMALS,
    RATES,
    key_columns,
    aggregate_by_level_and_day,
)
from stillshelf.outcomes import NOTES, RATE_CLASSES
from stillshelf.sources.tables import create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ("level", *key_columns())
VALUES = ("prior_count", *RATES)
# A key is present on a date if it has any row on it, even one without a log_id or a known note.
COUNTS = ("n_rows", "n_logged", *(f"n_{slug}" for slug in RATE_CLASSES))

_RATE_COLUMNS = (*KEY, "run_date", *VALUES, "changed_in")
_KEYS_PER_GROUP = 1024
_DAY_BITS, _NO_DAY = 32, 2**31 - 1


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def daily_count_deltas(df: DataFrame) -> DataFrame:
    """Return the count deltas per key and date, from rows whose ``sign`` is 1 or -1."""
    note_conditions = (col("event_note") == NOTES[slug] for slug in RATE_CLASSES)
    conditions = zip(COUNTS, [lit(True), isnotnull("log_id"), *note_conditions])
    sums = [
        F.sum(when(cond, col("sign")).otherwise(0)).alias(name)
        for name, cond in conditions
    ]
    return aggregate_by_level_and_day(df, sums).select(*KEY, "run_date", *COUNTS)


def negate_counts(counts: DataFrame) -> DataFrame:
    """Negate the count columns, producing the deltas that cancel out ``counts``."""
    return counts.withColumns({name: -col(name) for name in COUNTS})


def sum_counts(dfs: Iterable[DataFrame], *extra_keys: str) -> DataFrame:
    """Sum counts and deltas by key and ``extra_keys``, keeping groups with positive ``n_rows``."""
    sums = (
        _union_by_name(dfs)
        .groupBy(*KEY, *extra_keys)
        .agg(*(F.sum(name).alias(name) for name in COUNTS))
    )
    return sums.where(col("n_rows") > 0)


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _key_day_indices(table: pa.Table) -> np.ndarray:
    """Encode each (key, date) as an integer that sorts by key, then date descending, nulls first."""
    key_codes = np.zeros(len(table), np.int64)
    for name in KEY:
        key_codes = _codes(
            pa.array(key_codes * len(table) + _codes(table[name].combine_chunks()))
        )
    days = (
        table["run_date"]
        .cast(pa.int32())
        .fill_null(_NO_DAY)
        .to_numpy()
        .astype(np.int64)
    )
    return (key_codes << _DAY_BITS) + _NO_DAY - days


def _columns_to_matrix(table: pa.Table, columns: Iterable[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns])


def _update_rates_for_keys(
    counts: pa.Table, old_rates: pa.Table, change_id: int
) -> pa.Table:
    """Recompute the rates of a group of keys and compare them with ``old_rates``.

    ``counts`` holds the keys' totals and their negated daily counts.
    """
    key_tables = [table.select([*KEY, "run_date"]) for table in (counts, old_rates)]
    all_indices = _key_day_indices(
        pa.concat_tables(key_tables, promote_options="default")
    )
    indices, old_indices = np.split(all_indices, [len(counts)])
    order = np.argsort(indices)
    starts = np.flatnonzero(np.diff(indices[order], prepend=-1))
    indices = indices[order[starts]]
    key_days = key_tables[0].take(order[starts])
    net_counts = np.add.reduceat(
        _columns_to_matrix(counts, COUNTS).take(order, axis=1), starts, axis=1
    )

    key_codes = indices >> _DAY_BITS
    prior = net_counts.cumsum(axis=1)
    prior -= (prior - net_counts).take(np.searchsorted(key_codes, key_codes), axis=1)
    has_rate = (
        key_days["run_date"].is_valid().to_numpy()
        & (net_counts[0] != 0)
        & (prior[0] > 0)
    )
    prior_count = prior[1, has_rate]
    class_counts = prior[2:, has_rate]
    scale = 10.0**RATE_DECIMALS
    rates = (
        np.rint(class_counts / np.where(prior_count, prior_count, np.nan) * scale)
        / scale
    )

    old_rates = old_rates.select([*VALUES, "changed_in"])
    old_rates = old_rates.take(
        pc.index_in(pa.array(indices[has_rate]), pa.array(old_indices))
    )
    current = np.vstack([prior_count, rates])
    previous = _columns_to_matrix(old_rates, VALUES)
    is_unchanged = (
        (current == previous) | (np.isnan(current) & np.isnan(previous))
    ).all(axis=0)
    changed_in = pc.if_else(
        is_unchanged, old_rates["changed_in"], pa.scalar(change_id, pa.int32())
    )
    values = [
        prior_count,
        *(pa.array(rate, from_pandas=True) for rate in rates),
        changed_in,
    ]
    return pa.table([*key_days.filter(has_rate).columns, *values], names=_RATE_COLUMNS)


def compute_incremental_rates(
    totals: DataFrame,
    daily_counts: Iterable[DataFrame],
    old_rates: DataFrame | None,
    change_id: int,
) -> DataFrame:
    """Compute rates from a start date onward, given stored ``totals`` and ``daily_counts`` since.

    ``changed_in`` is set to ``change_id`` for rows that are new or differ from ``old_rates``. All
    three inputs are cogrouped in one shuffle, in groups of about a thousand keys at any scale. Even
    the largest key has only a few rows per day, so each group is small enough to sum as arrays.
    """
    counts = _union_by_name([totals, *map(negate_counts, daily_counts)]).select(
        *KEY, "run_date", *COUNTS
    )
    dtypes = {
        "prior_count": "bigint",
        **dict.fromkeys(RATES, "double"),
        "changed_in": "int",
    }
    template_df = counts.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )
    schema = template_df.select(*_RATE_COLUMNS).schema
    if old_rates is None:
        old_rates = create_small_df(totals.sparkSession, [], schema)
    group_id = pmod(xxhash64(*KEY), lit(totals.count() // _KEYS_PER_GROUP + 1)).alias(
        "group"
    )
    return (
        counts.select(group_id, "*")
        .groupBy("group")
        .cogroup(old_rates.select(group_id, *_RATE_COLUMNS).groupBy("group"))
        .applyInArrow(
            lambda new, old: _update_rates_for_keys(new, old, change_id), schema
        )
    )
