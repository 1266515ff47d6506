"""Explicit schemas for the tables shared with other systems. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stillshelf.outcomes import PROBABILITY_COLUMNS


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASURES = (
    "oh_qty",
    "gap_days",
    "exp_scn_in_nosale_period",
    "unit_retail",
    "avg_sales_interval",
)

_ITEM_FIELDS = {
    "club_nbr": LongType(),
    "item_nbr": LongType(),
    "old_nbr": LongType(),
    "mkt": IntegerType(),
    "reg": IntegerType(),
    "cat": IntegerType(),
    "state": StringType(),
    "report_type": StringType(),
    "display_ind": StringType(),
    "oh_qty": IntegerType(),
    "gap_days": DoubleType(),
    "exp_scn_in_nosale_period": DoubleType(),
    "unit_retail": DoubleType(),
    "avg_sales_interval": DoubleType(),
    "item_desc": StringType(),
    "sales_floor_location": StringType(),
}

_ANSWERED_ITEM_FIELDS = {
    "log_id": LongType(),
    "run_date": DateType(),
    "event_ts": TimestampType(),
    "central_dt": DateType(),
    **_ITEM_FIELDS,
    "event_note": StringType(),
}

TRAINING_ROWS = _schema(**_ANSWERED_ITEM_FIELDS)

PRESPLIT_ROWS = _schema(
    **{**_ANSWERED_ITEM_FIELDS, "oh_qty": DoubleType()},
    ts_diff=DoubleType(),
    spurious=BooleanType(),
    action=BooleanType(),
)

CANDIDATE_ITEMS = _schema(candidate_id=LongType(), run_date=DateType(), **_ITEM_FIELDS)

ACTION_LOG = _schema(
    log_id=LongType(),
    event_ts=TimestampType(),
    event_user=StringType(),
    event_txt=StringType(),
    ds_uuid=StringType(),
    club_nbr=LongType(),
    item_nbr=LongType(),
    event_note=StringType(),
)

SCORED_ITEMS = _schema(
    uuid=StringType(),
    club_nbr=LongType(),
    item_nbr=LongType(),
    old_nbr=LongType(),
    run_date=DateType(),
    raw_score=DoubleType(),
    special_item=IntegerType(),
    report_type=StringType(),
    display_ind=StringType(),
)

HOLDOUT_SCORES = _schema(
    run_id=StringType(),
    club_nbr=LongType(),
    old_nbr=LongType(),
    run_date=DateType(),
    central_dt=DateType(),
    event_note=StringType(),
    **dict.fromkeys(PROBABILITY_COLUMNS, DoubleType()),
)

MODEL_VERSIONS = _schema(
    run_id=StringType(),
    name=StringType(),
    version=IntegerType(),
    stage=StringType(),
    stack_auc=DoubleType(),
)

PUBLISHED_CUTOFFS = _schema(
    club_nbr=LongType(),
    nosales_club_thresh=DoubleType(),
    cancelled_club_thresh=DoubleType(),
)

THRESHOLD_HISTORY = _schema(
    club_nbr=LongType(), nosales=DoubleType(), update_ts=StringType()
)

EXPORT_LINES = _schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

# Schema of a parsed export line. Field order matches the file header.
EXPORT_RECORD = _schema(
    log_id=LongType(),
    run_date=DateType(),
    club_nbr=LongType(),
    item_desc=StringType(),
    event_note=StringType(),
    oh_qty=IntegerType(),
    unit_retail=DoubleType(),
    event_ts=TimestampType(),
)

MODEL_REPORT = _schema(
    index=StringType(),
    precision=DoubleType(),
    recall=DoubleType(),
    f1_score=DoubleType(),
    support=DoubleType(),
)

METRICS = StructType([*_schema(run_id=StringType()), *MODEL_REPORT])

# Arrival time of each action log or training row, with one row per delivery.
ARRIVALS = _schema(log_id=LongType(), arrived_ts=TimestampType())

WEEKLY_JOURNAL = _schema(
    step_date=DateType(),
    step=StringType(),
    published_stores=LongType(),
    changed_stores=LongType(),
    nosales_cutoffs=LongType(),
    mean_nosales_cutoff=DoubleType(),
    mean_cancelled_cutoff=DoubleType(),
    stack_auc=DoubleType(),
    decision=StringType(),
    registered_version=IntegerType(),
    serving_version=IntegerType(),
)

INPUT_TABLES = {
    "action_log": ACTION_LOG,
    "candidate_items": CANDIDATE_ITEMS,
    "export_lines": EXPORT_LINES,
    "holdout_scores": HOLDOUT_SCORES,
    "model_versions": MODEL_VERSIONS,
    "presplit_test": PRESPLIT_ROWS,
    "presplit_train": PRESPLIT_ROWS,
    "published_cutoffs": PUBLISHED_CUTOFFS,
    "scored_items": SCORED_ITEMS,
    "threshold_history": THRESHOLD_HISTORY,
    "training_arrivals": ARRIVALS,
    "training_rows": TRAINING_ROWS,
}
