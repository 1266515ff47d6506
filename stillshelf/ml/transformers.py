"""Feature transformers that can be added to a Spark ML ``Pipeline`` and saved with it.

Each operates on named columns within a row, so feature branches can simply be chained.
"""

import math

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    weekday,
)

from stillshelf.functions.numeric import clip, log_scale, nan_to_null
from stillshelf.functions.text import extract_aisle
from stillshelf.ml.stage import Stage
from stillshelf.sources.scratch import materialize

_VECTORS_PER_TASK = 100_000


class KeepColumns(Stage, Transformer, HasInputCols):
    """Selects the ``inputCols`` in the given order."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*self.getInputCols())


class LogScale(Stage, Transformer, HasInputCols):
    """Adds ``<column>_log``: ``ln(1 + x)``, treating a negative or missing ``x`` as 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_cols = {f"{name}_log": log_scale(col(name)) for name in self.getInputCols()}
        return dataset.withColumns(log_cols)


class Clip(Stage, Transformer):
    """Clamps columns in place, preserving their types and missing values."""

    bounds = Param(
        Params._dummy(), "bounds", "per column, a lower and an upper bound or None"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)
        return dataset.withColumns(
            {
                name: clip(col(name), lower, upper).cast(dtypes[name])
                for name, (lower, upper) in self.getOrDefault(self.bounds).items()
            }
        )


class Aisle(Stage, Transformer, HasInputCols):
    """Adds ``<column>_proc``: the aisle of a location code, or ``na_<column>`` if it has none."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        aisle_cols = {
            f"{name}_proc": extract_aisle(col(name), f"na_{name}")
            for name in self.getInputCols()
        }
        return dataset.withColumns(aisle_cols)


class Weekday(Stage, Transformer, HasInputCols):
    """Adds ``<column>_proc``: the weekday of a date, from Monday = 0 to Sunday = 6."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weekday_cols = {f"{name}_proc": weekday(name) for name in self.getInputCols()}
        return dataset.withColumns(weekday_cols)


class RangeScalerModel(Stage, Model):
    """Scales each column's fitted range to 0..1 in place, without clipping out-of-range values."""

    ranges = Param(
        Params._dummy(), "ranges", "per column, the lowest and highest fitted value"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = {}
        for name, (min_value, max_value) in self.getOrDefault(self.ranges).items():
            span = 1.0 if min_value == max_value else max_value - min_value
            scaled_cols[name] = nan_to_null(
                (col(name).cast("double") - min_value) / span
            )
        return dataset.withColumns(scaled_cols)


class RangeScaler(Stage, Estimator, HasInputCols):
    """Computes the minimum and maximum of the ``inputCols`` in a single aggregation.

    Unlike Spark's ``MinMaxScaler``, it preserves nulls and maps a constant column to 0.
    """

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        columns = [nan_to_null(col(name)) for name in self.getInputCols()]
        ranges = dataset.agg(
            *(array(F.min(column), F.max(column)) for column in columns)
        ).first()
        return RangeScalerModel(ranges=dict(zip(self.getInputCols(), ranges)))


class StoredInputKMeans(KMeans):
    """Spark's k-means with materialized input, to avoid computing the upstream stages four times.

    Spark partitions the input by file size, but vectors are many times larger cached than on disk.
    If any partition has too many vectors, the input is repartitioned by row count instead.
    """

    def _fit(self, dataset: DataFrame) -> KMeansModel:
        row_id = monotonically_increasing_id().alias("_row")
        vectors_df = materialize(dataset.select(self.getFeaturesCol(), row_id))
        partition_counts = vectors_df.groupBy(spark_partition_id()).count()
        total_rows, max_partition_rows = partition_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if total_rows and max_partition_rows > _VECTORS_PER_TASK:
            parallelism = dataset.sparkSession.sparkContext.defaultParallelism
            vectors_df = vectors_df.repartition(
                max(math.ceil(total_rows / _VECTORS_PER_TASK), parallelism), "_row"
            )
        return super()._fit(vectors_df.drop("_row"))
