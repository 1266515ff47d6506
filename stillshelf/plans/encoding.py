"""Encode rows as model features. Fitted transformers are saved and reloaded before being applied."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from stillshelf.functions.draws import DEFAULT_SEED
from stillshelf.ml.inputs import STAGE1_FEATURES
from stillshelf.ml.one_hot import OneHot
from stillshelf.ml.store import SavedModel
from stillshelf.ml.transformers import (
    Aisle,
    Clip,
    LogScale,
    RangeScaler,
    StoredInputKMeans,
    Weekday,
)
from stillshelf.operators.rates import RATE_FEATURES
from stillshelf.plans.features import ROW_KEY, clean_training_rows
from stillshelf.plans.splits import is_train, split_features
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import MEASURES
from stillshelf.sources.scratch import materialize

LOG_FEATURES = tuple(f"{name}_log" for name in STAGE1_FEATURES)
NUMERIC_FEATURES = (*MEASURES, *RATE_FEATURES)

# Plausible (lower, upper) bounds for the measures that are clipped. None means unbounded.
PLAUSIBLE_BOUNDS = {
    "oh_qty": (0, 500),
    "gap_days": (0, None),
    "unit_retail": (None, 100),
    "avg_sales_interval": (0.5, 5),
}


def build_clustering_pipeline(
    num_clusters: int = 2, seed: int = DEFAULT_SEED
) -> Pipeline:
    """Build a pipeline that min-max scales the 50 numeric features and clusters them with k-means.

    The cluster ID is added as ``result``.
    """
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="scaled")
    kmeans = StoredInputKMeans(
        k=num_clusters,
        featuresCol="scaled",
        predictionCol="result",
        maxIter=300,
        seed=seed,
    )
    return Pipeline(stages=[RangeScaler(inputCols=NUMERIC_FEATURES), assembler, kmeans])


def design_matrix(with_clusters: bool = False) -> Pipeline:
    """Build the pipeline that produces the design matrix.

    The 40 numeric features come first, followed by one-hot encoded location, weekday, store,
    category and state. ``with_clusters`` adds the k-means cluster as the last categorical column.
    """
    stages = [LogScale(inputCols=STAGE1_FEATURES), Weekday(inputCols=["run_date"])]
    categorical_columns = [
        "sales_floor_location",
        "run_date_proc",
        "club_nbr",
        "cat",
        "state",
    ]
    if with_clusters:
        stages += build_clustering_pipeline().getStages()
        categorical_columns.append("result")
    encoder = OneHot(inputCols=categorical_columns, firstPosition=len(STAGE1_FEATURES))
    return Pipeline(stages=[*stages, encoder])


def _fit_and_reload(
    estimator: Estimator, rows: DataFrame, output_dir: str | None, name: str
) -> Transformer:
    spark = rows.sparkSession
    model = estimator.fit(rows)
    saved_model = SavedModel(spark, Outputs(spark, output_dir).path(f"models/{name}"))
    saved_model.replace(model)
    return saved_model.load(type(model))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 log-scaled stage-1 features, in model input order."""
    scaled_df = LogScale(inputCols=STAGE1_FEATURES).transform(
        split_features(spark, data_dir)
    )
    return scaled_df.select(*ROW_KEY, "split", "event_note", *LOG_FEATURES)


def clip_features(
    spark: SparkSession,
    data_dir: str,
    bounds: Mapping[str, tuple[float | None, float | None]] = PLAUSIBLE_BOUNDS,
) -> DataFrame:
    """Clip the candidates' measures to ``bounds``."""
    candidates_df = read_input(spark, data_dir, "candidate_items")
    return (
        Clip(bounds=dict(bounds))
        .transform(candidates_df)
        .select("candidate_id", *bounds)
    )


def location_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the aisle from each training row's sales-floor location."""
    training_df = read_input(spark, data_dir, "training_rows").select(
        *ROW_KEY, "sales_floor_location"
    )
    return Aisle(inputCols=["sales_floor_location"]).transform(training_df)


def weekday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of week from each training row's run date and answer date."""
    training_df = read_input(spark, data_dir, "training_rows").select(
        *ROW_KEY, "central_dt"
    )
    return Weekday(inputCols=["run_date", "central_dt"]).transform(training_df)


def one_hot_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the candidates' nonzero one-hot features, with the encoder fitted on clean training rows."""
    encoder = OneHot(inputCols=["sales_floor_location", "club_nbr", "cat", "state"])
    model = _fit_and_reload(
        encoder, clean_training_rows(spark, data_dir), output_dir, "one_hot"
    )
    return model.ones(read_input(spark, data_dir, "candidate_items"), ["candidate_id"])


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the candidates' measures, with the scaler fitted on clean training rows."""
    scaler = RangeScaler(inputCols=MEASURES)
    model = _fit_and_reload(
        scaler, clean_training_rows(spark, data_dir), output_dir, "ranges"
    )
    candidates_df = read_input(spark, data_dir, "candidate_items")
    return model.transform(candidates_df).select("candidate_id", *MEASURES)


def feature_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the full design matrix in sparse form, with the encoder fitted on the train split only."""
    features_df = materialize(split_features(spark, data_dir))
    train_df = features_df.filter(is_train())
    model = _fit_and_reload(design_matrix(), train_df, output_dir, "design_matrix")
    return model.transform(features_df).select(
        *ROW_KEY,
        "split",
        array(*LOG_FEATURES).alias("numeric_values"),
        "hot_positions",
        "width",
    )


def cluster_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each feature row to one of two k-means clusters."""
    features_df = materialize(
        split_features(spark, data_dir).select(*ROW_KEY, *NUMERIC_FEATURES)
    )
    model = _fit_and_reload(
        build_clustering_pipeline(), features_df, output_dir, "clusters"
    )
    return model.transform(features_df).select(*ROW_KEY, "result")
