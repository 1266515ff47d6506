"""Archive a known-good release and roll back to it if a later release performs badly.

Every training run is deployed regardless of its AUC. Restoring only the old model would pair it
with cutoffs on the new model's scale, so model, snapshots and cutoffs are archived and restored
together.
"""

from pyspark.sql import DataFrame, SparkSession

from stillshelf.ml.store import SavedModel
from stillshelf.plans.features import SNAPSHOTS_TABLE, stage_snapshots
from stillshelf.plans.publishing import read_current_cutoffs, replace_nosales_cutoffs
from stillshelf.plans.serving import release_history, get_current_release
from stillshelf.plans.training import LATEST_MODEL
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.tables import StagedWrite


def get_archived_release(outputs: Outputs, number: int) -> Outputs:
    """Return a release's archive directory, which has its own release record once complete."""
    return Outputs(outputs.spark, outputs.path(f"kept_releases/{number}"))


def _stage_copies(
    source: Outputs, target: Outputs, cutoffs: DataFrame
) -> list[StagedWrite]:
    source_model, target_model = (
        SavedModel(out.spark, out.path(LATEST_MODEL)) for out in (source, target)
    )
    return [
        target_model.stage_copy(source_model),
        *stage_snapshots(
            source.table(SNAPSHOTS_TABLE).read(), target.path(SNAPSHOTS_TABLE)
        ),
        target.published_cutoffs.stage(cutoffs),
    ]


def archive_release(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Copy the currently deployed model, snapshots and cutoffs to ``kept_releases/<number>``.

    An already archived release is left unchanged. Returns the archived cutoffs.
    """
    outputs = Outputs(spark, output_dir)

    def stage_archive() -> tuple[Outputs, list[StagedWrite], dict]:
        release = get_current_release(outputs)
        archive = get_archived_release(outputs, release["number"])
        cutoffs = read_current_cutoffs(outputs, data_dir)
        staged_writes = (
            []
            if archive.releases.latest()
            else _stage_copies(outputs, archive, cutoffs)
        )
        return archive, staged_writes, release["notes"]

    archive, staged_writes, metadata = outputs.read_consistently(stage_archive)
    if staged_writes:
        archive.releases.publish(staged_writes, **metadata)
    return archive.published_cutoffs.read()


def roll_back(
    spark: SparkSession, data_dir: str, output_dir: str, number: int
) -> DataFrame:
    """Redeploy an archived release's model, snapshots and nosales cutoffs as a new release.

    The current stores, their cancelled cutoffs and the registry are unchanged, and stores opened
    since get a null nosales cutoff. Idempotent: a rerun, e.g. after a crash, adds no extra release.
    Returns the release history.
    """
    outputs = Outputs(spark, output_dir)
    archive = get_archived_release(outputs, number)
    if not (archived_release := archive.releases.latest()):
        raise LookupError(f"release {number} has not been kept in {outputs.root}")
    outputs.releases.roll_forward()
    if get_current_release(outputs)["notes"].get("restores") != number:
        current_cutoffs = read_current_cutoffs(outputs, data_dir)
        cutoffs = replace_nosales_cutoffs(
            current_cutoffs, archive.published_cutoffs.read()
        )
        metadata = archived_release["notes"] | {"restores": number}
        outputs.releases.publish(_stage_copies(archive, outputs, cutoffs), **metadata)
    return release_history(spark, data_dir, output_dir)
