"""Commit several outputs atomically, such as a model and the cutoffs calibrated to it.

Each output is staged and linked to a pending release, then a single commit record is created. The
library reads the old version of every output until that record exists, and the new version after,
whether or not the files have been moved into place. The next job completes any unfinished moves.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from stillshelf.sources.files import SharedPath
from stillshelf.sources.tables import OverwriteFolder, PartitionedTable, StagedWrite

Result = TypeVar("Result")


class Releases:
    """Commit log for the outputs under ``root``, with one numbered JSON file per release in ``log_dir``."""

    def __init__(self, spark: SparkSession, root: str, log_dir: str = "releases"):
        self._spark = spark
        self._root = root
        self._log = SharedPath(spark, f"{root}/{log_dir}")

    def history(self) -> list[dict[str, Any]]:
        """Return each release's ``number``, ``notes`` and ``outputs``, oldest first."""
        return list(map(self._read, self._names()))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest release, or ``None`` if there are no releases."""
        filenames = self._names()
        return self._read(filenames[-1]) if filenames else None

    def publish(self, staged_writes: Iterable[StagedWrite], **notes: Any) -> int:
        """Commit all staged writes atomically and return the release number."""
        self.roll_forward()
        number = (self.latest() or {}).get("number", 0) + 1
        commit_path = self._log / f"{number:08d}-{uuid.uuid4().hex}.json"
        outputs = []
        for write in staged_writes:
            write.promise(commit_path)
            name = write.output.path.removeprefix(f"{self._root}/")
            partition_col = getattr(write.output, "column", None)
            outputs.append(
                {"name": name, "id": write.record["id"], "sliced_by": partition_col}
            )
        commit_path.create_text(
            json.dumps({"number": number, "notes": notes, "outputs": outputs})
        )
        self.roll_forward()
        return number

    def roll_forward(self) -> None:
        """Complete the latest release's pending file moves, such as after a crash. Idempotent."""
        for output in (self.latest() or {}).get("outputs", ()):
            args = (self._spark, f"{self._root}/{output['name']}")
            partition_col = output["sliced_by"]
            (
                PartitionedTable(*args, partition_col)
                if partition_col
                else OverwriteFolder(*args)
            ).settle()

    def within_one(self, read_fn: Callable[[], Result]) -> Result:
        """Return the result of ``read_fn``, retrying if a release commits meanwhile.

        ``read_fn`` must read eagerly, since lazy reads would run after the consistency check.
        """
        while True:
            releases_before = self._names()
            try:
                result = read_fn()
            except Exception:
                if self._names() == releases_before:
                    raise
            else:
                if self._names() == releases_before:
                    return result

    def _names(self) -> list[str]:
        return sorted(self._log.glob("[0-9]*.json"))

    def _read(self, filename: str) -> dict[str, Any]:
        return json.loads((self._log / filename).read_text())
