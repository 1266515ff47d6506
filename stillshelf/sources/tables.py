"""Crash-safe output tables at fixed paths, readable by any tool.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
would leave stores without cutoffs, and a job could not read the table it overwrites. Instead, every
write is staged in a hidden ``_stillshelf`` directory next to the table and then renamed into place.
Interrupted commits are completed on restart. Replaced data is deleted only if this run wrote it.
Otherwise it is archived, and ``superseded`` lists it for a retention policy. Only one application
may write to a table at a time.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillshelf.sources.csv_files import schema_from_header, read_csv, write_csv
from stillshelf.sources.files import SharedPath

# Directories (by write ID) and files (by path) that this run created and may therefore delete.
_made_here: set[str] = set()


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers. Call it to commit."""

    output: "Output"
    record: dict[str, Any]

    def __call__(self) -> None:
        self.output._commit(self.record)

    def promise(self, release: SharedPath) -> None:
        """Prepare a deferred commit that takes effect when the ``release`` file is created."""
        self.output._promise(self.record | {"release": release.absolute()})


class Output:
    """An output path with a hidden staging directory and a metadata record of its current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, sep, name = self.path.rpartition("/")
        self._home = SharedPath(spark, self.path)
        self._work = SharedPath(spark, f"{parent}{sep}_stillshelf/{name}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._record())

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed with the current version."""
        return self._record().get("notes", {})

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._record().get("writes", 0)

    def superseded(self) -> list[str]:
        """Return the paths of archived data from other runs, which is no longer read."""
        return [f"{self._work}/{name}" for name in self._work.glob("retired-*")]

    def content_id(self) -> str | None:
        """Return the unique write ID of the current version."""
        return self._record().get("id")

    def settle(self) -> None:
        """Apply any commits that an interrupted job logged but did not complete."""
        for record in self._decided():
            self._carry_out(record)

    def _decided(self) -> list[dict[str, Any]]:
        pending = [
            json.loads((self._work / n).read_text())
            for n in self._work.glob("pending-*")
        ]
        return [
            record
            for record in pending
            if "release" not in record
            or SharedPath(self.spark, record["release"]).exists()
        ]

    def _promise(self, record: dict[str, Any]) -> None:
        """Log a pending commit, first archiving any whose release file was never created."""
        self.settle()
        for name in self._work.glob("pending-*"):
            write_id = name.removeprefix("pending-")
            (self._work / f"staged-{write_id}").move_to(
                self._work / f"retired-{write_id}"
            )
            (self._work / name).move_to(self._work / f"retired-{write_id}/_{name}")
        (self._work / f"pending-{record['id']}").create_text(json.dumps(record))

    def _record(self) -> dict[str, Any]:
        raise NotImplementedError

    def _commit(self, record: dict[str, Any]) -> None:
        self._promise(record)
        self._carry_out(record)

    def _carry_out(self, record: dict[str, Any]) -> None:
        raise NotImplementedError

    def _require_content(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been saved at {self.path}")

    def _schema(self) -> StructType:
        self._require_content()
        return StructType.fromJson(self._record()["schema"])


class OverwriteFolder(Output):
    """An output whose entire directory is replaced on each commit."""

    _RECORD = "_table.json"

    def location(self) -> SharedPath:
        """Return the output path, or the staging path if a committed write was not yet moved."""
        staged_dirs = (
            self._work / f"staged-{record['id']}" for record in self._decided()
        )
        return next((folder for folder in staged_dirs if folder.exists()), self._home)

    def _record(self) -> dict[str, Any]:
        return self._record_in(self.location())

    def _record_in(self, folder: SharedPath) -> dict[str, Any]:
        file = folder / self._RECORD
        return json.loads(file.read_text()) if file.exists() else {}

    def _stage(self, write_fn: Callable[[str], object], **metadata: Any) -> StagedWrite:
        write_id = uuid.uuid4().hex
        staged_dir = self._work / f"staged-{write_id}"
        try:
            write_fn(str(staged_dir))
        except Exception:
            staged_dir.remove()
            raise
        record = {"id": write_id, "writes": self.writes() + 1, **metadata}
        (staged_dir / self._RECORD).create_text(json.dumps(record))
        _made_here.add(write_id)
        return StagedWrite(self, {"id": write_id})

    def _carry_out(self, record: dict[str, Any]) -> None:
        write_id = record["id"]
        staged_dir, retired_dir = (
            self._work / f"{prefix}-{write_id}" for prefix in ("staged", "retired")
        )
        if staged_dir.exists():
            self._home.move_to(retired_dir)
            staged_dir.move_to(self._home)
        (self._work / f"pending-{write_id}").move_to(self._home / "_commit.json")
        if self._record_in(retired_dir).get("id") in _made_here:
            retired_dir.remove()


class Table(OverwriteFolder):
    """A Parquet table that is fully overwritten on each write.

    If ``per`` is set, the table is partitioned by that column. Each partition can be read as a
    table of its own, but all are written in one pass and replaced together.
    """

    def __init__(self, spark: SparkSession, path: str, per: str | None = None):
        super().__init__(spark, path)
        self._partition_by = [per] if per else []

    def stage(self, rows: DataFrame, **notes: Any) -> StagedWrite:
        """Write ``rows`` to the staging directory. Call the result to commit them."""
        return self._stage(
            partial(self._write, rows), notes=notes, schema=rows.schema.jsonValue()
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read it back."""
        self.stage(rows, **notes)()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the table is overwritten."""
        schema = self._schema()
        return (
            self.spark.read.schema(schema)
            .parquet(str(self.location()))
            .select(*schema.names)
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, partitionBy=self._partition_by)


class CsvTable(Table):
    """A CSV table with headers and an explicit schema, which other tools may also write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, per: str | None = None
    ):
        super().__init__(spark, path, per)
        self.schema = schema

    def exists(self) -> bool:
        return self.location().exists()

    def read(self) -> DataFrame:
        self._require_content()
        path = str(self.location())
        schema = (
            self.schema
            if self._record()
            else schema_from_header(self.spark, path, self.schema)
        )
        return read_csv(self.spark, path, schema).select(*self.schema.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        write_csv(rows.select(*self.schema.names), folder, self._partition_by)


class PartitionedTable(Output):
    """A Parquet table partitioned by ``column``, with file-level commits.

    Each commit is written to a write-ahead log before its files are moved. Partition values must
    be non-null dates. An instance can be shared between threads.
    """

    # Compact a partition's small files into one when it has this many.
    _MAX_PARTS = 16
    _SMALL_BYTES = 8 * 1024 * 1024
    _ROWS_PER_FILE = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        options: Mapping | None = None,
    ):
        super().__init__(spark, path)
        self.column = column
        self._options = {"maxRecordsPerFile": self._ROWS_PER_FILE, **(options or {})}
        self._writing = threading.RLock()

    def slices(self) -> set[str]:
        """Return the written partition values as strings, including those of empty partitions."""
        return set(self._record().get("slices", ()))

    def files(self, partitions: Iterable | None = None) -> dict[str, int]:
        """Return file sizes by table-relative path, optionally limited to ``partitions``."""
        values = self._known(partitions)
        return (
            self._home.glob(f"{self.column}={{{','.join(values)}}}/*.parquet")
            if values
            else {}
        )

    def replace_slices(
        self,
        rows: DataFrame,
        covers: Iterable = (),
        expires: Iterable = (),
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        Partitions in ``covers`` are overwritten even if they receive no rows. Partitions in
        ``expires`` are dropped.
        """
        with self._writing:
            write_id, added = self._write(rows)
            covers = [*covers, *map(_get_partition_value, added)]
            self._change(write_id, added, rows.schema, notes, covers, expires)()

    def stage(
        self, rows: DataFrame, covers: Iterable = (), expires: Iterable = ()
    ) -> StagedWrite:
        """Stage ``rows`` to overwrite the partitions in ``covers`` and append to the others."""
        return self._change(
            *self._write(rows), rows.schema, self.notes(), covers, expires
        )

    def crowded_files(self, partitions: Iterable | None = None) -> list[str]:
        """Return the small files of fragmented partitions, for the next write to compact."""
        small_files = [
            file
            for file, size in self.files(partitions).items()
            if size < self._SMALL_BYTES
        ]
        file_counts = Counter(map(_get_partition_value, small_files))
        return [
            file
            for file in small_files
            if file_counts[_get_partition_value(file)] >= self._MAX_PARTS
        ]

    def append(
        self, rows: DataFrame, instead_of: Collection[str] = (), **notes: Any
    ) -> None:
        """Append ``rows`` and remove the files in ``instead_of`` in a single commit."""
        with self._writing:
            self._change(
                *self._write(rows), rows.schema, self.notes() | notes, files=instead_of
            )()

    def read(
        self, partitions: Iterable | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read ``partitions`` (all by default), optionally adding a source ``file`` column."""
        return self.read_paths(
            [f"{self.column}={value}" for value in self._known(partitions)], with_file
        )

    def read_paths(self, paths: Collection[str], with_file: bool = False) -> DataFrame:
        """Read the given partition directories or files without listing the rest of the table."""
        schema = self._schema()
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{path}" for path in paths))
            file_col = substring_index("_metadata.file_path", "/", -2)
        else:
            df = create_small_df(self.spark, [], schema)
            file_col = lit("")
        return df.select(
            *schema.names, *([file_col.alias("file")] if with_file else [])
        )

    def _known(self, partitions: Iterable | None) -> list[str]:
        return sorted(
            self.slices()
            if partitions is None
            else self.slices() & set(map(str, partitions))
        )

    def _record(self) -> dict[str, Any]:
        with self._writing:
            self.settle()
            for name in self._home.glob("_table-*"):
                return json.loads((self._home / name).read_text())
            return {}

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        write_id = uuid.uuid4().hex
        staged_dir = self._work / f"staged-{write_id}"
        rows.write.options(**self._options).parquet(
            str(staged_dir), partitionBy=self.column
        )
        added = list(staged_dir.glob(f"{self.column}=*/*.parquet"))
        created_paths = (
            f"{self.path}/{file}" for file in (*added, f"_table-{write_id}")
        )
        _made_here.update([write_id, *created_paths])
        return write_id, added

    def _change(
        self,
        write_id: str,
        added: list[str],
        schema: StructType,
        notes: dict[str, Any],
        covers: Iterable = (),
        expires: Iterable = (),
        files: Collection[str] = (),
    ) -> StagedWrite:
        existing = self.slices()
        overwritten = set(map(str, covers))
        expired = set(map(str, expires))
        partitions = (
            existing | overwritten | set(map(_get_partition_value, added))
        ) - expired
        for value in partitions & overwritten - existing:
            (self._home / f"{self.column}={value}").make_folder()
        record = {
            "id": write_id,
            "writes": self.writes() + 1,
            "added": added,
            "dropped": [
                *files,
                *self.files(overwritten | expired),
                *self._home.glob("_table-*"),
            ],
            "slices": sorted(partitions),
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        return StagedWrite(self, record)

    def _carry_out(self, record: dict[str, Any]) -> None:
        """Apply a commit one partition at a time. File names are unique, so this is idempotent."""
        write_id = record["id"]
        added = set(record["added"])
        staged_dir = self._work / f"staged-{write_id}"
        for file in sorted([*record["dropped"], *added], key=_get_partition_value):
            if file in added:
                (staged_dir / file).move_to(self._home / file)
            elif f"{self.path}/{file}" in _made_here:
                (self._home / file).remove()
                _made_here.discard(f"{self.path}/{file}")
            else:
                (self._home / file).move_to(self._work / f"retired-{write_id}/{file}")
        (self._work / f"pending-{write_id}").move_to(self._home / f"_table-{write_id}")
        if write_id in _made_here:
            staged_dir.remove()


def _get_partition_value(file: str) -> str:
    return file.partition("/")[0].partition("=")[2]
