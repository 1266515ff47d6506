"""Fast approximate metrics from sketches and histograms. They scan every row but shuffle little."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from stillshelf.functions.notes import is_stock_action
from stillshelf.functions.numeric import all_not_null
from stillshelf.functions.scores import rank_score
from stillshelf.operators.auc import approx_auc
from stillshelf.operators.rates import LEVELS
from stillshelf.operators.thresholds import approx_best_cutoffs
from stillshelf.plans.cutoffs import STORE_SEGMENT
from stillshelf.plans.matching import (
    DEFAULT_JOB_DATE,
    is_cancelled,
    read_matches,
    segment,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.tables import create_small_df

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_LEVEL_SKETCH_SCHEMA = "level string, rows bigint, sketch binary"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's AUC to within 0.5% of the exact value."""
    holdout_df = read_input(spark, data_dir, "holdout_scores")
    return approx_auc(
        holdout_df, ["run_id"], rank_score(), is_stock_action(col("event_note"))
    )


def approx_store_cutoffs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Find a cutoff per store and segment whose F1 is within 0.01 of the optimum."""
    return approx_best_cutoffs(read_matches(spark, data_dir, as_of), STORE_SEGMENT)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per store and segment, to show how many items a cutoff would select."""
    percentiles = percentile_approx(
        "raw_score", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [percentiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    return (
        read_input(spark, data_dir, "scored_items")
        .filter(isnotnull("raw_score"))
        .groupBy(segment(is_cancelled()).alias("segment"), "club_nbr")
        .agg(count("*").alias("n_rows"), *quantile_columns)
    )


def approx_level_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate level's cardinality, to size the feature job before it runs.

    Builds one HyperLogLog sketch per level and day. Summing the daily estimates gives the distinct
    (key, day) count, and the union of the sketches gives the distinct key count.
    """
    key_hashes = [
        when(all_not_null(key), xxhash64(*key)).alias(name)
        for name, key in LEVELS.items()
    ]
    daily_aggs = [
        struct(
            lit(level).alias("level"),
            count(level).alias("rows"),
            hll_sketch_agg(level, _SKETCH_BITS).alias("sketch"),
        )
        for level in LEVELS
    ]
    sketches_df = (
        read_input(spark, data_dir, "training_rows")
        # Hash in a generator so codegen applies; inside the sketch aggregates it would be interpreted.
        .select("run_date", inline(array(struct(*key_hashes))))
        .groupBy("run_date")
        .agg(array(*daily_aggs).alias("levels"))
        .select(inline("levels"))
    )
    level_defaults_df = create_small_df(
        spark, [(level, 0, None) for level in LEVELS], _LEVEL_SKETCH_SCHEMA
    )
    return (
        sketches_df.unionByName(level_defaults_df)
        .groupBy("level")
        .agg(
            F.sum("rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys"),
            coalesce(F.sum(hll_sketch_estimate("sketch")), lit(0)).alias("n_key_days"),
        )
    )
