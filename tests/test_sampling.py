"""Test undersampling, shuffling and folds for guaranteed counts, uniformity and reproducibility."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, trunc

from stillshelf.functions.notes_sql import NORMALIZED_NOTE
from stillshelf.operators.rates import RATE_FEATURES
from stillshelf.operators.sampling import mark_undersampled
from stillshelf.outcomes import NO_ACTION, SCRUBBER_NOTE
from stillshelf.plans import presplit, splits
from stillshelf.plans.features import ROW_KEY
from stillshelf.plans.features_sql import CLEAN_TRAINING_ROWS
from stillshelf.plans.splits_sql import SPLIT
from stillshelf.sources.outputs import Outputs
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.tables import NOON, write_tables

CLEAN_KEYS_SQL = (
    f"SELECT club_nbr, old_nbr, run_date, event_note FROM ({CLEAN_TRAINING_ROWS})"
)


def get_sampled_ids(df, seed=1) -> set[int]:
    marked_df = mark_undersampled(df, col("majority"), ["store"], ["id"], 11, seed)
    return {row.id for row in marked_df.where("sampled").collect()}


def expected_undersampled_counts(rows) -> Counter:
    """Return the expected row count per (store, note) after undersampling."""
    counts = Counter(rows)
    return +Counter(
        {key: n // 11 if key[1] == NO_ACTION else n for key, n in counts.items()}
    )


def test_samples_exactly_one_in_eleven_majority_rows_per_store(table):
    group_sizes = {
        (1, True): 10,
        (2, True): 11,
        (None, True): 23,
        (1, False): 3,
        (2, None): 2,
    }
    group_keys = [key for key, count in group_sizes.items() for _ in range(count)]
    df = table(
        "id int, store int, majority boolean",
        [(i, *k) for i, k in enumerate(group_keys)],
    )
    sampled_counts = Counter(group_keys[i] for i in get_sampled_ids(df))
    assert sampled_counts == {
        (2, True): 1,
        (None, True): 2,
        (1, False): 3,
        (2, None): 2,
    }


def test_large_store_sample_is_exact_uniform_and_determined_by_seed(spark):
    size = 220_005
    df = spark.range(size).withColumns({"store": lit(1), "majority": lit(True)})
    ids = get_sampled_ids(df)
    assert len(ids) == 20_000
    decile_counts, _ = np.histogram(list(ids), bins=10, range=(0, size))
    assert np.abs(decile_counts - 2000).max() < 5 * math.sqrt(2000)
    assert get_sampled_ids(df.repartition(3).sortWithinPartitions(desc("id"))) == ids
    assert len(get_sampled_ids(df, seed=2) & ids) == pytest.approx(
        20_000 / 11, rel=0.15
    )


def test_split_job_writes_train_test_and_undersampled_tables(spark, awkward_data, out):
    result_df = splits.split_job(spark, awkward_data, out)
    expected_sql = f"SELECT *, {SPLIT} AS split FROM ({CLEAN_KEYS_SQL})"
    assert_matches_sql(result_df.drop("sampled"), expected_sql, awkward_data)

    outputs = Outputs(spark, out)
    tables = splits.read_splits(outputs)
    train_rows = collect_rows(tables.train.select("club_nbr", "event_note"))
    sampled_rows = collect_rows(tables.undersampled.select("club_nbr", "event_note"))
    assert Counter(sampled_rows) == expected_undersampled_counts(train_rows)
    sampled_keys = collect_rows(result_df.where("sampled").select(*ROW_KEY))
    assert_rows_equal(tables.undersampled.select(*ROW_KEY), sampled_keys)
    assert (
        set(RATE_FEATURES)
        < set(tables.undersampled.columns)
        == set(tables.test.columns)
    )

    store_ranks = pd.Series([store for store, _ in sampled_rows]).rank()
    assert abs(np.corrcoef(store_ranks, store_ranks.index)[0, 1]) < 5 / math.sqrt(
        len(sampled_rows)
    )
    assert outputs.table("split_rows").notes() == {
        "split_date": "2024-03-12",
        "train_percent": pytest.approx(100 * len(train_rows) / result_df.count()),
    }


def test_presplit_undersampling_counts_duplicates_and_adds_no_rows(spark, awkward_data):
    sampled_rows = collect_rows(presplit.presplit_undersample_job(spark, awkward_data))
    normalized_sql = f"SELECT club_nbr, {NORMALIZED_NOTE}, log_id, old_nbr, run_date FROM presplit_train"
    _, input_rows = run_sql(normalized_sql, awkward_data)
    assert Counter(sampled_rows) <= Counter(input_rows)
    assert Counter(row[:2] for row in sampled_rows) == expected_undersampled_counts(
        row[:2] for row in input_rows
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    row = {"club_nbr": 1, "run_date": NOON.date(), "event_note": SCRUBBER_NOTE}
    duplicates = [row | {"old_nbr": item} for item in (1, 2)] * 1100
    data_dir = write_tables(tmp_path, presplit_train=duplicates, presplit_test=[])
    sampled_counts = Counter(
        row.old_nbr
        for row in presplit.presplit_undersample_job(spark, data_dir).collect()
    )
    assert sampled_counts.total() == 200 and 65 < sampled_counts[1] < 135


def test_shuffle_assigns_each_position_once_uncorrelated_with_keys(spark, either_data):
    shuffled_df = splits.shuffle_rows(spark, either_data)
    assert_matches_sql(shuffled_df.drop("position"), CLEAN_KEYS_SQL, either_data)
    pdf = shuffled_df.toPandas()
    assert sorted(pdf.position) == list(range(1, len(pdf) + 1))
    for column in ROW_KEY:
        assert abs(pdf.position.corr(pdf[column].rank())) < 5 / math.sqrt(len(pdf))
    assert_rows_equal(
        splits.shuffle_rows(spark, either_data), collect_rows(shuffled_df)
    )
    assert (
        splits.shuffle_rows(spark, either_data, seed=1).intersect(shuffled_df).count()
        < 10
    )


def test_folds_are_balanced_overall_and_within_each_month(spark, either_data):
    folds_df = splits.kfold_assign(spark, either_data)
    assert_matches_sql(folds_df.drop("fold"), CLEAN_KEYS_SQL, either_data)
    pdf = folds_df.select("fold", trunc("run_date", "month").alias("month")).toPandas()
    assert set(pdf.fold) == set(range(5))
    for group in [pdf, *(month_pdf for _, month_pdf in pdf.groupby("month"))]:
        fold_sizes = np.bincount(group.fold, minlength=5)
        assert np.abs(fold_sizes - len(group) / 5).max() <= 2 * math.sqrt(len(group))
