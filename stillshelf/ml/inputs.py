"""Feature, label and probability columns shared by the models."""

import sys

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    transform,
    when,
)

from stillshelf.functions.notes import class_index
from stillshelf.functions.numeric import log_scale
from stillshelf.outcomes import CLASSES, PROBABILITY_COLUMNS

# The 40 feature columns that are log-scaled for the stage-1 models, in input order.
STAGE1_FEATURES = (
    "oh_qty",
    "club_nbr_cat_update_loc_tpr",
    "club_nbr_cat_new_price_sign_tpr",
    "club_nbr_update_loc_tpr",
    "club_nbr_new_price_sign_tpr",
    "club_nbr_cat_add_to_picklist_tpr",
    "item_nbr_update_ohq_tpr",
    "item_nbr_add_to_picklist_tpr",
    "club_nbr_add_to_picklist_tpr",
    "avg_sales_interval",
    "club_nbr_cat_no_action_taken_tpr",
    "club_nbr_no_action_taken_tpr",
    "item_nbr_no_action_taken_tpr",
    "cat_add_to_picklist_tpr",
    "unit_retail",
    "exp_scn_in_nosale_period",
    "club_nbr_cat_update_ohq_tpr",
    "cat_update_ohq_tpr",
    "club_nbr_update_ohq_tpr",
    "state_cat_add_to_picklist_tpr",
    "reg_cat_update_ohq_tpr",
    "state_cat_new_price_sign_tpr",
    "mkt_cat_new_price_sign_tpr",
    "mkt_cat_update_ohq_tpr",
    "reg_cat_add_to_picklist_tpr",
    "state_cat_update_ohq_tpr",
    "cat_new_price_sign_tpr",
    "mkt_cat_update_loc_tpr",
    "mkt_update_loc_tpr",
    "mkt_new_price_sign_tpr",
    "mkt_cat_add_to_picklist_tpr",
    "mkt_no_action_taken_tpr",
    "reg_no_action_taken_tpr",
    "cat_no_action_taken_tpr",
    "mkt_cat_no_action_taken_tpr",
    "state_cat_update_loc_tpr",
    "gap_days",
    "reg_new_price_sign_tpr",
    "mkt_update_ohq_tpr",
    "state_cat_no_action_taken_tpr",
)
# Number of leading stage-1 features that stage 2 reuses alongside the stage-1 probabilities.
STAGE2_FEATURE_COUNT = 20

# Declares all five classes to Spark ML, even if some are missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(CLASSES)}}


def raw_feature_values() -> Column:
    """Return the unscaled features as an array, for tasks that scale rows in batches."""
    return array(*(col(name).cast("double") for name in STAGE1_FEATURES))


def feature_values() -> Column:
    """Return the array of log-scaled features used by every stage-1 model.

    Spark ML rejects infinity, so infinite inputs are treated as the largest finite double.
    """
    upper_bound = log1p(lit(sys.float_info.max))
    return transform(
        array(*STAGE1_FEATURES), lambda value: least(log_scale(value), upper_bound)
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector column built from ``feature_values``."""
    return df.withColumn("features", array_to_vector(feature_values()))


def with_label(df: DataFrame) -> DataFrame:
    """Keep rows whose note is one of the five classes and add the class index as ``label``."""
    label = class_index(col("event_note")).cast("double")
    return df.filter(label.isNotNull()).select(
        "*", label.alias("label", metadata=_LABEL_METADATA)
    )


def prepare_examples(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``label``, ``features`` and any ``extra_cols`` from the rows with a valid label."""
    return with_features(with_label(df)).select("label", "features", *extra_cols)


def probability_column(model_name: str) -> str:
    """Return the name of the vector column that holds a model's five class probabilities."""
    return f"{model_name}_probability"


def probability_array(model_name: str) -> Column:
    """Return a model's five class probabilities as an array, or null if it made no prediction."""
    vector = col(probability_column(model_name))
    return when(vector.isNotNull(), vector_to_array(vector))


def log_loss(probability_col: str) -> Column:
    """Return the negative log of the probability that ``probability_col`` assigns to ``label``."""
    true_class_prob = get(
        vector_to_array(col(probability_col)), col("label").cast("int")
    )
    return -log(greatest(true_class_prob, lit(sys.float_info.min)))


def with_class_probabilities(scored_df: DataFrame, model_name: str) -> DataFrame:
    """Replace a model's probability vector with the five ``p_<slug>`` columns."""
    array_df = scored_df.withColumn("_shares", probability_array(model_name))
    class_cols = {name: col("_shares")[i] for i, name in enumerate(PROBABILITY_COLUMNS)}
    return array_df.withColumns(class_cols).drop(
        "_shares", probability_column(model_name)
    )
