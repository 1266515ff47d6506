"""Inject failures between writing and committing a table's files, and track what a job reads."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from stillshelf.sources.files import SharedPath
from stillshelf.sources.tables import Output, OverwriteFolder, PartitionedTable


class Stopped(Exception):
    """Simulates a process crash."""


@contextmanager
def fail_before_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` commits to the named table, then raise ``Stopped`` on the rest."""
    allowed_commits = iter(range(after))

    def inject_failure(commit: Callable, is_commit: Callable[[dict], bool]) -> Callable:
        def failing_commit(table: Output, record: dict) -> None:
            is_target = table.path.endswith(f"/{table_name}") and is_commit(record)
            if is_target and next(allowed_commits, None) is None:
                raise Stopped(table.path)
            commit(table, record)

        return failing_commit

    with ExitStack() as patches:
        patches.enter_context(
            patch.object(Output, "_commit", inject_failure(Output._commit, bool))
        )
        for output_cls in (OverwriteFolder, PartitionedTable):
            failing_release_commit = inject_failure(
                output_cls._carry_out, lambda record: "release" in record
            )
            patches.enter_context(
                patch.object(output_cls, "_carry_out", failing_release_commit)
            )
        yield


@contextmanager
def fail_at_rename(number: int, within: str = "") -> Iterator[None]:
    """Allow ``number`` renames of paths containing ``within``, then raise ``Stopped`` on the rest."""
    original_move = SharedPath.move_to
    allowed_renames = iter(range(number))

    def failing_move(path: SharedPath, target: SharedPath) -> None:
        if within in str(path) and next(allowed_renames, None) is None:
            raise Stopped(str(path))
        original_move(path, target)

    with patch.object(SharedPath, "move_to", failing_move):
        yield


@contextmanager
def track_rows_read() -> Iterator[Counter]:
    """Count rows read per file of a partitioned table, adding the file's row count on each read."""
    original_read_paths = PartitionedTable.read_paths
    rows_read = Counter()

    def counting_read_paths(
        table: PartitionedTable, paths: list[str], with_file: bool = False
    ):
        for path in (Path(table.path, path) for path in paths):
            for file in path.glob("*.parquet") if path.is_dir() else [path]:
                rows_read[file] += pq.read_metadata(file).num_rows
        return original_read_paths(table, paths, with_file)

    with patch.object(PartitionedTable, "read_paths", counting_read_paths):
        yield rows_read
