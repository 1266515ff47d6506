"""Measure feature drift between the training set and the candidates to be scored."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    posexplode,
    rint,
    try_divide,
    when,
)

from stillshelf.functions.numeric import log_scale
from stillshelf.ml.inputs import STAGE1_FEATURES
from stillshelf.operators.rates import attach_rates, latest_rates, stored_rates
from stillshelf.plans.features import clean_training_rows, with_rate_features
from stillshelf.plans.splits import is_train, with_split
from stillshelf.sources.inputs import read_input
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

_SIDES = ("train", "candidate")
_MIN_BIN_FRACTION = 0.0001
_BUCKETS_PER_UNIT = 1024


def _value_counts(train_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Count train and candidate rows per feature index (``place``) and log-scaled value."""

    def unpivot_features(df: DataFrame, is_train_side: bool) -> DataFrame:
        values = posexplode(array(*STAGE1_FEATURES)).alias("place", "raw")
        return df.select(values, lit(is_train_side).alias("is_train"))

    return (
        unpivot_features(train_df, True)
        .union(unpivot_features(candidates_df, False))
        .groupBy("place", log_scale(col("raw")).alias("value"))
        .agg(
            count_if("is_train").alias("train"),
            count_if(~col("is_train")).alias("candidate"),
        )
    )


def _with_decile_bins(counts: DataFrame) -> DataFrame:
    """Add ``bin``, the number of bin edges (0 and the nine train deciles) strictly below the value.

    The number of deciles below a value is derived from the cumulative count of train rows below it.
    That count is summed within narrow value buckets and then across buckets, so no single task has
    to sort all values of a feature.
    """
    train_count = col("train")
    bucketed_df = counts.withColumn("band", rint(col("value") * _BUCKETS_PER_UNIT))
    feature_window = Window.partitionBy("place")
    bucket_offsets_df = (
        bucketed_df.groupBy("place", "band")
        .agg(F.sum(train_count).alias("train"))
        .select(
            "place",
            "band",
            (
                F.sum(train_count).over(feature_window.orderBy("band")) - train_count
            ).alias("in_lower_bands"),
            F.sum(train_count).over(feature_window).alias("total"),
        )
    )
    count_below_in_bucket = (
        F.sum(train_count).over(Window.partitionBy("place", "band").orderBy("value"))
        - train_count
    )
    count_below = col("in_lower_bands") + count_below_in_bucket
    deciles_below = least(
        call_function("div", count_below * 10, greatest("total", lit(1))), lit(9)
    )
    bin_index = deciles_below + (col("value") > 0).cast("int")
    return bucketed_df.join(bucket_offsets_df, ["place", "band"]).withColumn(
        "bin", bin_index
    )


def compute_input_drift(train_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) and summary statistics for each feature.

    Reports the row count, mean and fraction of zeros of both datasets, which must already include
    the rate features. An empty dataset gets a row count of 0 and null statistics.
    """
    value = col("value")
    grouped_by_bin = _with_decile_bins(
        materialize(_value_counts(train_df, candidates_df))
    ).groupBy("place", "bin")
    bins_df = grouped_by_bin.agg(
        *(F.sum(side).alias(side) for side in _SIDES),
        *(F.sum(when(col(s) > 0, value * col(s))).alias(f"{s}_sum") for s in _SIDES),
    )

    def bin_fraction(side: str) -> Column:
        total = F.sum(side).over(Window.partitionBy("place"))
        return when(
            total > 0, greatest(try_divide(side, total), lit(_MIN_BIN_FRACTION))
        )

    def mean(bin_sum: Column, side: str) -> Column:
        return try_divide(F.sum(bin_sum), F.sum(side))

    expected, actual = map(bin_fraction, _SIDES)
    is_zero = (col("bin") == 0).cast("int")
    stats_df = (
        bins_df.withColumn("psi", (actual - expected) * log(actual / expected))
        .groupBy("place")
        .agg(
            *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
            *(mean(col(f"{side}_sum"), side).alias(f"{side}_mean") for side in _SIDES),
            *(
                mean(col(side) * is_zero, side).alias(f"{side}_zero_share")
                for side in _SIDES
            ),
            F.sum("psi").alias("psi"),
        )
    )
    feature_names = [
        (index, f"{name}_log") for index, name in enumerate(STAGE1_FEATURES)
    ]
    feature_names_df = create_small_df(
        train_df.sparkSession, feature_names, "place int, feature string"
    )
    count_columns = [f"{side}_rows" for side in _SIDES]
    return (
        feature_names_df.join(stats_df, "place", "left")
        .drop("place")
        .fillna(0, count_columns)
    )


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of all 40 features between the train split and the candidates to be scored."""
    clean_df = materialize(clean_training_rows(spark, data_dir))
    rates = stored_rates(clean_df)
    snapshots = materialize(latest_rates(rates), per="level")
    return compute_input_drift(
        with_rate_features(with_split(clean_df).filter(is_train()), rates),
        attach_rates(
            read_input(spark, data_dir, "candidate_items"), snapshots, same_day=False
        ),
    )
