"""Model storage that replaces a saved model and its metadata atomically."""

from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable

from stillshelf.sources.files import SharedPath
from stillshelf.sources.tables import OverwriteFolder, StagedWrite

Loaded = TypeVar("Loaded", bound=MLReadable)


class SavedModel(OverwriteFolder):
    """The storage location of a single Spark ML model."""

    def replace(self, model: MLWritable, **notes: Any) -> None:
        """Save ``model`` and publish it with its ``notes`` metadata in a single commit."""
        self._stage(model.save, notes=notes)()

    def stage_copy(self, other: "SavedModel", **notes: Any) -> StagedWrite:
        """Stage a copy of another saved model without a Spark job. Call the result to commit it."""

        def copy_files(path: str) -> None:
            source = other.location()
            target = SharedPath(self.spark, path)
            for name in source.glob("[^_]*"):
                (source / name).copy_to(target / name)

        return self._stage(copy_files, notes=other.notes() | notes)

    def load(self, model_type: type[Loaded]) -> Loaded:
        """Load the current model. Raises ``FileNotFoundError`` if none has been saved."""
        self._require_content()
        return model_type.load(str(self.location()))
