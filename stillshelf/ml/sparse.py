"""Assemble the design matrix as one sparse vector per row, for use with any Spark ML estimator."""

import sys
from typing import Any

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    least,
    lit,
    log1p,
    transform,
)

from stillshelf.ml.stage import Stage


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column from ascending indices and their values, without densifying.

    Spark cannot cast to ``VectorUDT``, but accepts the equivalent struct from an Arrow UDF.
    """

    @arrow_udf(VectorUDT())
    def assemble(index_arrays: pa.Array, value_arrays: pa.Array) -> pa.Array:
        vector_types = pa.repeat(pa.scalar(0, pa.int8()), len(index_arrays))
        sizes = pa.repeat(pa.scalar(size, pa.int32()), len(index_arrays))
        return pa.StructArray.from_arrays(
            [vector_types, sizes, index_arrays, value_arrays], VectorUDT.sqlType().names
        )

    return assemble(indices, values)


class SparseAssembler(Stage, Transformer, HasInputCols, HasOutputCol):
    """Adds a sparse vector of the feature layout's slice ``[start, end)``, reindexed from 0.

    The layout has the log-scaled ``inputCols`` first, followed by the one-hot features set in
    ``hot_positions``. Estimators reject infinity, so it is capped at the log of the largest double.
    """

    start = Param(
        Params._dummy(), "start", "the first position of the layout that is kept"
    )
    end = Param(Params._dummy(), "end", "the position after the last that is kept")

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(start=0, outputCol="features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start = self.getOrDefault(self.start)
        end = self.getOrDefault(self.end)
        max_value = log1p(lit(sys.float_info.max))
        numeric_cols = [
            least(col(name), max_value) for name in self.getInputCols()[start:end]
        ]
        hot_indices = F.filter(
            "hot_positions", lambda index: index.between(start, end - 1)
        )
        numeric_indices = lit(list(range(len(numeric_cols)))).cast("array<int>")
        indices = concat(
            numeric_indices, transform(hot_indices, lambda index: index - start)
        )
        ones = array_repeat(lit(1.0), F.size(hot_indices))
        values = concat(array(*numeric_cols).cast("array<double>"), ones)
        vector = sparse_vector(end - start, indices, values)
        metadata = {"ml_attr": {"num_attrs": end - start}}
        return dataset.select("*", vector.alias(self.getOutputCol(), metadata=metadata))
