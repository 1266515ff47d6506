"""Base class for this library's custom pipeline stages."""

from typing import Any

from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Accepts params as keyword arguments and supports standard Spark ML persistence."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)
