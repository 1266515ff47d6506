"""Tests that compare reports with hand-computed results on small, fully synthetic tables."""

import math
from datetime import date, timedelta

import pytest

from stillshelf.ml.inputs import STAGE1_FEATURES
from stillshelf.outcomes import NO_ACTION
from stillshelf.plans import (
    audits,
    evaluation,
    features,
    monitoring,
    promotion,
    publishing,
    splits,
)
from stillshelf.plans.drift import compute_input_drift
from stillshelf.plans.weekly import read_input_as_of
from stillshelf.sources.schemas import ARRIVALS
from tests.compare import assert_rows_equal
from tests.tables import (
    NOON,
    ON_HANDS,
    PICKLIST,
    make_answer_event,
    make_scored_item,
    write_tables,
)

THREE_WEEKS_SECONDS = 21 * 86_400
JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)


def _make_lists_and_log() -> dict[str, list[dict]]:
    """Build the scored items and action log.

    Store 1 responds to three items on 1 April and two on 22 April; store 2 to one of its two.
    """
    second_run = {"uuid": "run-2", "run_date": date(2024, 4, 22)}
    scored_items = [
        make_scored_item(1, 0.2),
        make_scored_item(2, 0.4),
        make_scored_item(3, 0.9),
        make_scored_item(3, 0.9),
    ]
    scored_items += [
        make_scored_item(4, 0.1, special_item=1),
        make_scored_item(5, 0.1, display_ind="Hidden"),
    ]
    scored_items += [
        make_scored_item(1, 0.8, club_nbr=2),
        make_scored_item(2, 0.3, club_nbr=2),
    ]
    scored_items += [
        make_scored_item(1, 0.45, **second_run),
        make_scored_item(2, 0.7, **second_run),
    ]
    action_log = [
        make_answer_event(1, 1, 0),
        make_answer_event(2, 1, 60, NO_ACTION),
        make_answer_event(3, 2, 120),
        make_answer_event(4, 3, 180),
        make_answer_event(5, 8, 183),
        make_answer_event(6, 9, 300),
        make_answer_event(7, 1, 0, club_nbr=2),
        make_answer_event(8, 1, THREE_WEEKS_SECONDS + 1000, ds_uuid="run-2"),
        make_answer_event(9, 2, THREE_WEEKS_SECONDS + 2000, NO_ACTION, ds_uuid="run-2"),
        make_answer_event(10, 2, 400, None, event_txt="item_scan"),
        make_answer_event(11, 7, -100 * 86_400 - 2, club_nbr=2),
    ]
    return {"scored_items": scored_items, "action_log": action_log}


def _make_training_rows() -> list[dict]:
    """Build 30 training rows on one day in January and 2 test rows in April, all for store 1."""
    notes = (
        [(JANUARY, NO_ACTION)] * 24 + [(JANUARY, PICKLIST)] * 5 + [(JANUARY, ON_HANDS)]
    )
    return [
        dict(log_id=i, old_nbr=i, club_nbr=1, run_date=run_date, event_note=note)
        | dict(display_ind="Display", oh_qty=1)
        for i, (run_date, note) in enumerate([*notes, (APRIL, PICKLIST), (APRIL, None)])
    ]


def _make_holdout_scores() -> list[dict]:
    """Build picklist probabilities for two model versions on overlapping holdout rows."""
    notes = [PICKLIST, PICKLIST, NO_ACTION, NO_ACTION]
    probabilities_by_run = {
        "old": [0.75, 0.25, 0.125],
        "new": [0.875, 0.375, 0.25, 0.25],
    }
    return [
        dict(run_id=run_id, club_nbr=1, old_nbr=i, run_date=APRIL, central_dt=APRIL)
        | dict(event_note=note, p_add_to_picklist=p, p_no_action_taken=1 - p)
        for run_id, probabilities in probabilities_by_run.items()
        for i, (note, p) in enumerate(zip(notes, probabilities))
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        **_make_lists_and_log(),
        training_rows=_make_training_rows(),
        presplit_train=[{"oh_qty": 1.5}, {"oh_qty": math.nan}],
        presplit_test=[],
        holdout_scores=_make_holdout_scores(),
        candidate_items=[
            {"candidate_id": 1, "club_nbr": 1},
            {"candidate_id": 2, "club_nbr": 2},
        ],
        model_versions=[
            dict(run_id="old", name="m", version=1, stage="Production"),
            dict(run_id="new", name="m", version=2, stage="None"),
        ],
        published_cutoffs=[
            {"club_nbr": store, "nosales_club_thresh": 0.5} for store in (1, 2)
        ],
        threshold_history=[
            dict(club_nbr=1, nosales=0.125, update_ts="2024-04-26 14:00"),
            dict(club_nbr=2, nosales=0.75, update_ts="2024-04-26T14:00Z"),
            dict(club_nbr=2, nosales=0.0, update_ts="04/26/2024 14:00"),
            dict(club_nbr=3, nosales=0.0, update_ts="2024-04-26 14:00"),
        ],
    )


# Maps each report function to (filter condition, expected rows).
EXAMPLES = {
    audits.cutoff_funnel: (
        "true",
        [
            *[("log_raw", 11, 2), ("log_window", 10, 2), ("log_staff", 9, 2)],
            *[("log_latest", 8, 2), ("log_clean", 7, 2), ("list_raw", 10, 2)],
            *[
                ("list_window", 9, 2),
                ("list_first", 8, 2),
                ("list_clean", 7, 2),
                ("matched", 6, 2),
            ],
        ],
    ),
    audits.match_coverage: ("true", [(1, 5, 6, 5, 0, 1, 1.0), (2, 2, 1, 1, 1, 0, 0.5)]),
    audits.match_key_violations: (
        "true",
        [("log", "run-1", 1, 1, 2, 1), ("list", "run-1", 1, 3, 2, 1)],
    ),
    audits.rapid_click_audit: (
        "true",
        [(1, "ann.lee", 8, 1, 1, 0.125), (2, "ann.lee", 2, 0, 1, 0.5)],
    ),
    audits.note_audit: (
        "true",
        [
            ("action_log", PICKLIST, 8, "add_to_picklist", True, 1),
            ("action_log", NO_ACTION, 2, "no_action_taken", False, 0),
            ("training_rows", NO_ACTION, 24, "no_action_taken", False, 0),
            ("training_rows", PICKLIST, 6, "add_to_picklist", True, 1),
            ("training_rows", ON_HANDS, 1, "update_ohq", True, 1),
            ("training_rows", None, 1, None, True, 0),
        ],
    ),
    audits.table_profile: (
        "column_name IN ('oh_qty', 'nosales_club_thresh')",
        [
            ("training_rows", "oh_qty", "int", 32, 32, True),
            ("presplit_train", "oh_qty", "double", 2, 1, True),
            ("presplit_test", "oh_qty", "double", 0, 0, True),
            ("published_cutoffs", "nosales_club_thresh", "double", 2, 2, False),
        ],
    ),
    # Cutoffs fitted on the earlier period are 0.4 and 0.8. Shrinkage raises store 1's to 0.5,
    # which makes its later action a false negative.
    monitoring.cutoff_backtest: (
        "true",
        [
            ("nosales", "raw", 2, 2, 1, 1, 0.5, 1.0, 2 / 3),
            ("nosales", "shrunk", 2, 1, 1, 0, 0.0, 0.0, 0.0),
        ],
    ),
    monitoring.weekly_score_drift: (
        "true",
        [
            ("nosales", APRIL, 4, 0.75, 0.575, 1.0),
            ("nosales", date(2024, 4, 22), 2, 0.5, 0.575, 0.0),
        ],
    ),
    monitoring.threshold_reconcile: (
        "true",
        [
            (1, "2024-04-26 14:00", 0.5, 0.125, 0.375, True, 1),
            (2, "2024-04-26T14:00Z", 0.5, 0.75, 0.25, False, 1),
        ],
    ),
    splits.class_weights: (
        "true",
        [(NO_ACTION, 2, 2.5), (PICKLIST, 5, 1.0), (ON_HANDS, 1, 5.0)],
    ),
    splits.split_summary: ("true", [(APRIL - timedelta(days=50), 30, 2, 93.75)]),
    features.daily_outcome_counts: (
        "true",
        [
            ("club_nbr", "1", JANUARY, 30, 24, 5, 1, 0, 0),
            ("club_nbr", "1", APRIL, 2, 0, 1, 0, 0, 0),
        ],
    ),
    publishing.recent_thresholds: ("true", [("old", 1, 3, 0.25), ("new", 1, 4, 0.375)]),
    promotion.run_comparison: (
        "true",
        [
            ("m", PICKLIST, PICKLIST, 1, 0.125),
            ("m", NO_ACTION, NO_ACTION, 2, 0.125),
            ("m", "missing", NO_ACTION, 1, None),
        ],
    ),
    evaluation.confusion_matrix: (
        "run_id = 'new'",
        [
            ("new", PICKLIST, PICKLIST, 1),
            ("new", PICKLIST, NO_ACTION, 1),
            ("new", NO_ACTION, NO_ACTION, 2),
        ],
    ),
    evaluation.metrics_job: (
        "run_id = 'new'",
        [
            ("new", PICKLIST, 1.0, 0.5, 2 / 3, 2.0),
            ("new", NO_ACTION, 2 / 3, 1.0, 0.8, 2.0),
            ("new", "accuracy", 0.75, 0.75, 0.75, 0.75),
            ("new", "macro avg", 5 / 6, 0.75, 11 / 15, 4.0),
            ("new", "weighted avg", 5 / 6, 0.75, 11 / 15, 4.0),
        ],
    ),
    evaluation.probability_calibration: (
        "run_id = 'new' AND class_slug = 'add_to_picklist'",
        [
            ("new", "add_to_picklist", 2, 2, 0.25, 0.0, 5 / 16, 17 / 128),
            ("new", "add_to_picklist", 3, 1, 0.375, 1.0, 5 / 16, 17 / 128),
            ("new", "add_to_picklist", 8, 1, 0.875, 1.0, 5 / 16, 17 / 128),
        ],
    ),
}


@pytest.mark.parametrize("report", EXAMPLES)
def test_report_matches_hand_computed_rows(spark, data, report):
    condition, expected = EXAMPLES[report]
    assert_rows_equal(report(spark, data).filter(condition), expected)


def test_snapshot_lookup_returns_rates_before_latest_day_for_known_store(spark, data):
    rate_columns = ["club_nbr_no_action_taken_tpr", "club_nbr_add_to_picklist_tpr"]
    rates_df = features.snapshot_lookup(spark, data).select(
        "candidate_id", *rate_columns
    )
    assert_rows_equal(rates_df, [(1, 0.8, 0.167), (2, None, None)])


def test_as_of_read_uses_earliest_arrival_and_keeps_rows_without_arrival_record(
    spark, table, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        action_log=[make_answer_event(log_id, 5, -9999) for log_id in (1, 2, 3)],
    )
    assert read_input_as_of(spark, data_dir, "action_log", NOON).count() == 3
    early_ts = NOON - timedelta(hours=1)
    late_ts = NOON + timedelta(days=1)
    arrivals_df = table(ARRIVALS, [(1, early_ts), (1, late_ts), (2, late_ts)])
    arrivals_df.write.parquet(f"{data_dir}/action_arrivals.parquet")
    assert_rows_equal(
        read_input_as_of(spark, data_dir, "action_log", NOON).select("log_id"),
        [(1,), (3,)],
    )


def test_input_drift_uses_train_deciles_and_is_null_without_candidates(table):
    schema = ", ".join(f"{name} double" for name in STAGE1_FEATURES)
    train_df = table(schema, [[float(n)] * 40 for n in range(1, 11)])
    candidates_df = table(schema, [[None] * 40, [99.0] * 40])
    bin_proportions = [(0.5, 0.0001), *[(0.0001, 0.1)] * 9, (0.5, 0.1)]
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in bin_proportions
    )
    train_mean = math.log(math.factorial(11)) / 10
    expected = [(10, 2, train_mean, math.log(10), 0.0, 0.5, psi)] * 40
    assert_rows_equal(
        compute_input_drift(train_df, candidates_df).drop("feature"), expected
    )
    expected = [(10, 0, train_mean, None, 0.0, None, None)] * 40
    assert_rows_equal(
        compute_input_drift(train_df, candidates_df.limit(0)).drop("feature"), expected
    )
