"""One-hot encoding that keeps the category levels in a distributed lookup table.

Spark's ``StringIndexer`` collects all levels in one process and sorts numbers as strings. The
cardinality of stores and locations grows with the data, so this encoder indexes the levels with a
distributed sort and looks them up with joins.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    inline,
    isnan,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType, NumericType

from stillshelf.ml.stage import Stage
from stillshelf.operators.joins import join_lookup, estimate_row_bytes
from stillshelf.operators.ordering import number_rows
from stillshelf.sources.scratch import materialize

_LEVELS_SCHEMA = "column string, level string, position int"


def _column_level_pair(name: str) -> list[Column]:
    return [lit(name).alias("column"), col(name).cast("string").alias("level")]


class OneHotModel(Stage, Model, HasInputCols):
    """Adds ``hot_positions``, a row's active indices in ascending order, and the vector ``width``.

    A null or unseen value sets no indicator. ``levels`` is the lookup table that maps each
    ``column`` and ``level`` (as a string) to a ``position``.
    """

    width = Param(
        Params._dummy(), "width", "the number of positions in the whole layout"
    )
    levelBytes = Param(
        Params._dummy(), "levelBytes", "the measured size of the table of levels"
    )

    def __init__(self, levels: DataFrame | None = None, **params: Any):
        super().__init__(**params)
        self.levels = levels

    def _width(self) -> Column:
        return lit(self.getOrDefault(self.width)).alias("width")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        level_cols = {
            f"_level_{name}": col(name).cast("string") for name in self.getInputCols()
        }
        encoded_df = keyed_df = dataset.withColumns(level_cols)
        position_cols = [f"_position_{name}" for name in self.getInputCols()]
        for name, level_col, position_col in zip(
            self.getInputCols(), level_cols, position_cols
        ):
            lookup_df = self.levels.filter(col("column") == name).select(
                col("level").alias(level_col), col("position").alias(position_col)
            )
            encoded_df = join_lookup(
                encoded_df,
                lookup_df,
                [level_col],
                self.getOrDefault(self.levelBytes),
                keyed_df,
            )
        hot_positions = array_compact(array(*position_cols)).alias("hot_positions")
        return encoded_df.select(*dataset.columns, hot_positions, self._width())

    def ones(self, dataset: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per active indicator: ``key``, ``position``, ``feature`` and ``width``."""
        level_structs = array(
            *(struct(*_column_level_pair(name)) for name in self.getInputCols())
        )
        feature = concat_ws("_", "column", "level").alias("feature")
        level_bytes = self.getOrDefault(self.levelBytes)
        return (
            join_lookup(
                dataset.select(*key, inline(level_structs)),
                self.levels,
                ["column", "level"],
                level_bytes,
            )
            .filter(isnotnull("position"))
            .select(*key, "position", feature, self._width())
        )

    @staticmethod
    def indicator_columns(
        dataset: DataFrame, levels: Mapping[str, Sequence]
    ) -> DataFrame:
        """Add a 0/1 column ``<column>_<level>`` for each column and level in ``levels``."""
        indicators = [
            col(name).eqNullSafe(level).cast("int").alias(f"{name}_{level}")
            for name, column_levels in levels.items()
            for level in column_levels
        ]
        return dataset.select("*", *indicators)

    def write(self) -> MLWriter:
        return _LevelsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LevelsReader(cls)


class _LevelsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.levels.write.parquet(f"{path}/levels")


class _LevelsReader(DefaultParamsReader):
    def load(self, path: str) -> OneHotModel:
        model = super().load(path)
        model.levels = self.sparkSession.read.schema(_LEVELS_SCHEMA).parquet(
            f"{path}/levels"
        )
        return model


class OneHot(Stage, Estimator, HasInputCols):
    """Assigns a position to each distinct non-null value of the ``inputCols``, column by column.

    Within a column, numbers are sorted by value and strings by code point. Positions start at
    ``firstPosition``, which reserves the leading positions for numeric features.
    """

    firstPosition = Param(
        Params._dummy(), "firstPosition", "the position of the first indicator"
    )

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(firstPosition=0)

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        def build_level_struct(column_index: int, name: str) -> Column:
            data_type = dataset.schema[name].dataType
            numeric_key = col(name) if isinstance(data_type, NumericType) else lit(None)
            # Large bigints lose precision as doubles, so break ties on the exact value.
            integral_key = (
                col(name) if isinstance(data_type, IntegralType) else lit(None)
            )
            return struct(
                *_column_level_pair(name),
                lit(column_index).alias("place"),
                numeric_key.cast("double").alias("number"),
                integral_key.cast("bigint").alias("exact"),
            )

        first_position = self.getOrDefault(self.firstPosition)
        level_structs = array(
            *(build_level_struct(*column) for column in enumerate(self.getInputCols()))
        )
        is_present = isnotnull("level") & ~isnan("number")
        distinct_df = (
            dataset.select(inline(level_structs)).filter(is_present).distinct()
        )
        levels = materialize(
            number_rows(
                distinct_df, ["place", "number", "exact", "level"], "rank"
            ).select(
                "column",
                "level",
                (col("rank") + (first_position - 1)).cast("int").alias("position"),
            )
        )
        num_levels, level_bytes = levels.agg(
            count("*"), F.sum(estimate_row_bytes(levels))
        ).first()
        return OneHotModel(
            levels,
            inputCols=self.getInputCols(),
            width=first_position + num_levels,
            levelBytes=level_bytes or 0,
        )
