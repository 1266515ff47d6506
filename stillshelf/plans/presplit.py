"""Jobs that use another system's train/test split, for a like-for-like comparison with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stillshelf.functions.draws import seeded_hash
from stillshelf.functions.notes import normalize_legacy_note
from stillshelf.functions.numeric import truncate_to_bigint
from stillshelf.operators.dedup import number_duplicates
from stillshelf.operators.rates import RATE_FEATURES, stored_rates
from stillshelf.plans.features import ROW_KEY, with_rate_features
from stillshelf.plans.publishing import read_current_cutoffs
from stillshelf.plans.splits import (
    Splits,
    build_features_and_sample,
    with_sampled_flag,
    write_splits,
)
from stillshelf.plans.training import (
    TEST_COLUMNS,
    TrainingOptions,
    deploy_model,
    train_and_test,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import PRESPLIT_ROWS
from stillshelf.sources.scratch import materialize

DEFAULT_TABLES = ("presplit_train", "presplit_test")
_INTEGER_COLUMNS = ("oh_qty", "ts_diff", "spurious", "action")
# These tables have no primary key, so a row is identified by its hash and its duplicate number.
_ROW_ID_COLUMNS = (*ROW_KEY, "row_hash", "copy_number")


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables with a ``split`` label, cast integer columns and normalize legacy notes."""
    combined = train.withColumn("split", lit("train")).unionByName(
        test.withColumn("split", lit("test")), allowMissingColumns=True
    )
    return combined.withColumns(
        {
            "oh_qty": truncate_to_bigint(col("oh_qty")),
            "ts_diff": truncate_to_bigint(col("ts_diff")),
            "spurious": col("spurious").cast("int"),
            "action": col("action").cast("int"),
            "event_note": normalize_legacy_note(col("event_note")),
        }
    )


def _read_combined(
    spark: SparkSession, data_dir: str, tables: tuple[str, str]
) -> DataFrame:
    return union_splits(
        *(read_input(spark, data_dir, name, PRESPLIT_ROWS) for name in tables)
    )


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Add row ID columns and materialize, so that duplicate rows are sampled independently."""
    row_hash = seeded_hash(rows.columns, 0, "identity")
    return materialize(
        number_duplicates(rows, "copy_number").withColumn("row_hash", row_hash)
    )


def prepare_presplit_tables(
    data_dir: str, outputs: Outputs, tables: tuple[str, str] = DEFAULT_TABLES
) -> Splits:
    """Add features to the two tables, balance the classes and write the three training splits."""
    rows = _with_row_ids(_read_combined(outputs.spark, data_dir, tables))
    return write_splits(
        build_features_and_sample(rows, _ROW_ID_COLUMNS)[0], outputs, _ROW_ID_COLUMNS
    )


def presplit_feature_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, str] = DEFAULT_TABLES,
) -> DataFrame:
    """Write ``presplit_features``: both tables' rows with outcome rates computed over their union."""
    rows = _read_combined(spark, data_dir, tables)
    features = with_rate_features(rows, stored_rates(rows))
    stored = Outputs(spark, output_dir).table("presplit_features").replace(features)
    return stored.select(
        "split", "log_id", *ROW_KEY, "event_note", *_INTEGER_COLUMNS, *RATE_FEATURES
    )


def presplit_undersample_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, str] = DEFAULT_TABLES,
) -> DataFrame:
    """Write the normalized tables and the undersampled train rows; return the undersampled rows."""
    rows = with_sampled_flag(
        _with_row_ids(_read_combined(spark, data_dir, tables)), _ROW_ID_COLUMNS
    )
    presplit_outputs = Outputs(spark, Outputs(spark, output_dir).path("presplit"))
    undersampled = write_splits(rows, presplit_outputs, _ROW_ID_COLUMNS).undersampled
    return undersampled.select(
        "club_nbr", "event_note", "log_id", "old_nbr", "run_date"
    )


def presplit_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, str] = DEFAULT_TABLES,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train and evaluate the stacked model on the given split and refresh the cutoffs.

    Returns the scored test rows.
    """
    outputs = Outputs(spark, output_dir)
    outputs.releases.roll_forward()
    run = train_and_test(
        prepare_presplit_tables(data_dir, outputs, tables), outputs, options
    )
    deploy_model(run, read_current_cutoffs(outputs, data_dir), outputs)
    return run.scored.select(*TEST_COLUMNS)
