"""Access to the tables in a job's output directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stillshelf.sources.releases import Releases, Result
from stillshelf.sources.schemas import PUBLISHED_CUTOFFS
from stillshelf.sources.scratch import create_scratch_folder
from stillshelf.sources.tables import CsvTable, PartitionedTable, Table


class Outputs:
    """Named tables under ``output_dir``, which defaults to a new scratch directory.

    Jobs that use the same directory share its published cutoffs and model registry.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (output_dir or create_scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, per: str | None = None) -> Table:
        return Table(self.spark, self.path(name), per)

    def csv(self, name: str, schema: StructType, per: str | None = None) -> CsvTable:
        return CsvTable(self.spark, self.path(name), schema, per)

    def sliced(self, name: str, partition_col: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_col)

    @property
    def published_cutoffs(self) -> CsvTable:
        """The cutoffs that determine which items appear on the stores' lists."""
        return self.csv("published_cutoffs", PUBLISHED_CUTOFFS)

    @property
    def registry(self) -> Table:
        """The registered model versions and their stages."""
        return self.table("model_versions")

    @property
    def releases(self) -> Releases:
        """The commit log of which model, snapshots and cutoffs were deployed together."""
        return Releases(self.spark, self.root)

    @property
    def rate_deliveries(self) -> Releases:
        """The commit log of deliveries that incrementally updated the rates and snapshots."""
        return Releases(self.spark, self.root, "rate_deliveries")

    def read_consistently(self, read_fn: Callable[[], Result]) -> Result:
        """Return the result of ``read_fn``, retrying if a release or rate delivery commits meanwhile."""
        return self.releases.within_one(
            partial(self.rate_deliveries.within_one, read_fn)
        )
