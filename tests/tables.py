"""Input table builders for tests. All names, notes and malformed lines are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stillshelf.outcomes import LEGACY_NOTES, NO_ACTION, NOTES, PROBABILITY_COLUMNS
from stillshelf.sources.schemas import EXPORT_RECORD, INPUT_TABLES

PICKLIST = NOTES["add_to_picklist"]
ON_HANDS = NOTES["update_ohq"]
NOON = datetime(2024, 4, 2, 12, tzinfo=UTC)


def write_table_file(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the schema of input table ``name``; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to ``data_dir`` and return its path as a string."""
    for name, rows in tables.items():
        write_table_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_answer_event(
    log_id: int, item: int | None, seconds: float, note: str | None = PICKLIST, **other
):
    """Build an action log event for a staff answer at store 1, ``seconds`` after ``NOON``."""
    return {
        "log_id": log_id,
        "event_ts": NOON + timedelta(seconds=seconds),
        "event_user": "ann.lee",
        "event_txt": "root_cause",
        "ds_uuid": "run-1",
        "club_nbr": 1,
        "item_nbr": item,
        "event_note": note,
    } | other


def make_scored_item(item: int | None, score: float | None, **other) -> dict:
    """Build a ``scored_items`` row that joins to ``make_answer_event`` for the same item."""
    return {
        "uuid": "run-1",
        "club_nbr": 1,
        "item_nbr": 900,
        "old_nbr": item,
        "run_date": date(2024, 4, 1),
        "raw_score": score,
        "special_item": 0,
        "report_type": "N",
        "display_ind": "Display",
    } | other


_EDGE_CASE_NOTES = [None, "", "add to picklist", 'a "b",\nc']
_NOTES = [*NOTES.values(), *[NO_ACTION] * 6, *LEGACY_NOTES, *_EDGE_CASE_NOTES]
_STORES = [1, 1, 1, 1, 2, 3, 10, 0]
_TEXTS = [
    "RED-ONION é~",
    ' pad\\ "q", ',
    "a\r\nb\rc\n",
    "Onion|`\t",
    "SHREDDED 🧅",
    "#",
    "",
    None,
]
_LOCATIONS = [
    "A12-3-4",
    "END CAP-2",
    "FRONT",
    "-7",
    "B7 - 2",
    "Ü4-1",
    "é-1",
    "𝒜-1",
    "",
    None,
]
_USERS = ["ann.lee"] * 5 + [
    "žofia.ø",
    "bo.x",
    " ann.lee",
    "a-b.c",
    "system",
    "batch.",
    None,
]
_SCORES = [0.12345, 0.12346, 0.12354, 0.5, 0.5, 0.00005, 0.0, 1.0, None, math.nan]
# Cover both boundaries of the cutoff job's window and the daylight saving time transition.
_LIST_DAYS = [date(2024, 3, day) for day in (6, 7, 9, 30)] + [
    date(2024, 4, 17),
    date(2024, 4, 18),
    date(2024, 4, 19),
    date(2024, 5, 1),
    date(2024, 5, 2),
]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def _generate_lists_and_log(rng: random.Random) -> tuple[list[dict], list[dict]]:
    scored_items, action_log = [], []
    for log_id in range(1500):
        day = rng.choice(_LIST_DAYS)
        row = make_scored_item(
            rng.choice([*range(25), None]),
            rng.choice(_SCORES) if rng.random() < 0.5 else rng.random(),
            uuid=f"{day}-{rng.choice('aaab')}",
            club_nbr=rng.choice(_STORES),
            item_nbr=rng.choice([7, 8, None]),
            run_date=day,
            special_item=rng.choice([0, 0, 0, 0, 0, 1, None]),
            report_type=rng.choice(["N", "N", "C", "c", None]),
            display_ind=rng.choice(["Display"] * 8 + ["Display ", "Hidden", None]),
        )
        offset = rng.choice([0, 0, 3595, 3600, 21_599, 86_400, rng.randrange(86_400)])
        offset += rng.choice(
            [0, 2, 5.9, 6, 40, rng.randrange(5000), rng.randrange(5000)]
        )
        event = make_answer_event(
            log_id,
            row["old_nbr"],
            0,
            rng.choice(_NOTES),
            event_ts=_midnight(day) + timedelta(days=1, seconds=offset),
            event_user=rng.choice(_USERS),
            event_txt=rng.choice(
                ["root_cause"] * 12 + [" Root_Cause ", "item_scan", None]
            ),
            ds_uuid=rng.choice([row["uuid"]] * 15 + [None]),
            club_nbr=rng.choice([row["club_nbr"]] * 15 + [None]),
        )
        scored_items.append(row)
        action_log.append(event)
    # Store 20 has only cancelled items, and store 21 has only unscored items.
    scored_items += [
        make_scored_item(1, 0.4, club_nbr=20, report_type="C"),
        make_scored_item(1, None, club_nbr=21),
    ]
    action_log += [
        make_answer_event(2000, 1, 0, club_nbr=20),
        make_answer_event(2001, 1, 0, club_nbr=21),
    ]
    return _add_duplicates(rng, scored_items), _add_duplicates(rng, action_log)


def _generate_answered_item(rng: random.Random, days_back: list[int]) -> dict:
    day = date(2024, 5, 1) - timedelta(days=rng.choice(days_back))

    def random_measure() -> float | None:
        return rng.choice(
            [rng.uniform(0, 200)] * 8 + [-1.0, 0.1 + 0.2, 1e7, None, math.nan]
        )

    return {
        "log_id": rng.choice([rng.randrange(5), rng.randrange(5), None]),
        "run_date": day,
        "event_ts": rng.choice(
            [_midnight(day) + timedelta(1, rng.randrange(2), 7), None]
        ),
        "central_dt": rng.choice(
            [day + timedelta(1)] * 5 + [day + timedelta(100), None]
        ),
        "club_nbr": rng.choice(_STORES),
        "item_nbr": rng.choice([0, 7, 8, None]),
        "old_nbr": rng.randrange(12),
        "mkt": rng.choice([1, 2, None]),
        "reg": rng.choice([1, 2, None]),
        "cat": rng.choice([0, 1, 2, 10, None]),
        "state": rng.choice(["QA", "qa", "Q|1", "", None]),
        "report_type": rng.choice(["N", "N", "N", "C", "c", None]),
        "display_ind": rng.choice(["Display"] * 12 + ["display", None]),
        "oh_qty": rng.choice([rng.randrange(900)] * 10 + [0, -3, None]),
        "gap_days": random_measure(),
        "exp_scn_in_nosale_period": random_measure(),
        "unit_retail": random_measure(),
        "avg_sales_interval": random_measure(),
        "item_desc": rng.choice(_TEXTS),
        "sales_floor_location": rng.choice(_LOCATIONS),
        "event_note": rng.choice(_NOTES),
    }


def _generate_presplit_rows(
    rng: random.Random, count: int, days_back: list[int]
) -> list[dict]:
    numbers = [2.9, -2.9, 40.0, 1e19, math.nan, None]
    flags = [True, False, None]
    rows = [
        _generate_answered_item(rng, days_back)
        | {name: rng.choice(numbers) for name in ("oh_qty", "ts_diff")}
        | {name: rng.choice(flags) for name in ("spurious", "action")}
        for _ in range(count)
    ]
    return _add_duplicates(rng, rows)


def _generate_registry_and_holdout(rng: random.Random) -> tuple[list[dict], list[dict]]:
    # Model name -> (stage, predictive skill) per version. A skill of None means no holdout rows.
    models = {
        "better": [
            ("Production", 0.3),
            ("None", None),
            ("Production", 0.5),
            ("None", 0.9),
        ],
        "worse": [
            ("Production", 0.95),
            ("Archived", None),
            ("Staging", None),
            ("None", 0.7),
        ],
        "poor": [("None", 0.0), ("Production", None)],
        "first": [("None", 0.8)],
        "untested": [("Production", 0.5), ("None", None)],
        "settled": [("Production", None)],
    }
    registry, holdout = [], []
    for name, versions in models.items():
        for version, (stage, skill) in enumerate(versions, start=1):
            run = {"run_id": f"{name}-{version}"}
            logged_auc = rng.choice([0.75, None])
            registry.append(
                run
                | dict(name=name, version=version, stage=stage, stack_auc=logged_auc)
            )
            for item in rng.sample(range(130), 0 if skill is None else 120):
                day = date(2024, 4, 20) + timedelta(days=item % 12)
                note = rng.choice(_NOTES)
                probs = {
                    p: rng.choice([0.0, 0.1, 0.2, math.nan])
                    for p in PROBABILITY_COLUMNS
                }
                if note in (PICKLIST, ON_HANDS) and rng.random() < skill:
                    probs["p_update_ohq"] = rng.uniform(0.4, 0.6)
                answer_date = rng.choice([day + timedelta(days=1)] * 9 + [None])
                row = dict(
                    club_nbr=item % 4,
                    old_nbr=item,
                    run_date=day,
                    central_dt=answer_date,
                )
                holdout.append(run | row | probs | {"event_note": note})
    return registry, holdout


def _make_export_lines() -> list[dict]:
    timestamp = "2024-03-01 10:00:00"
    lines = [
        ",".join(EXPORT_RECORD.names),
        f'1,2024-02-29,7," a, ""b"" \\",,12.0,3.5,{timestamp}.123456+00:00',
        f'2,2024-02-29,7, é \\,"",-3,4,{timestamp}-06:00',
        ",,,,,,,",
        "",
        f"3,2024-02-30,7,a,b,1,1,{timestamp}+00:00",
        f"4,2024-02-29,7,a,b,1.5,1,{timestamp}+00:00",
        f"5,2024-02-29,7,a,b,3000000000,1,{timestamp}+00:00",
        f"6,2024-02-29,7,a,b,1,1e3,{timestamp}+00:00",
        f"7,2024-02-29, 7,a,b,1,1,{timestamp}+00:00",
        f"8,2024-02-29,7,a,b,1,1,{timestamp}",
        f'9,2024-02-29,7,"open,b,1,1,{timestamp}+00:00',
        f"10,2024-02-29,7,a,b,1,1,{timestamp}+00:00,",
        "11,2024-02-29,7,a,b,1,1",
        '12,2024-02-29,7,"' + 'long ""text"", ' * 5000 + '",b,1,1,',
    ]
    return [
        dict(line_id=i, file_name="a.csv", line_text=line)
        for i, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables: small, with ties, duplicates, nulls, NaNs and boundary values."""
    rng = random.Random(seed)
    scored_items, action_log = _generate_lists_and_log(rng)
    registry, holdout = _generate_registry_and_holdout(rng)
    days_back = [0, 1, 7, 49, 50, 51, 52, 90, 120, 150, 180, 181, 182, 183, 270]
    cutoffs = {0: 0.15, 1: 0.5, 2: 0.1, 3: math.nan, 4: 0.8, 5: 0.86, 6: None}
    timestamps = [
        "2024-04-26 14:03:11.1",
        "2024-04-26T18:00:00Z",
        "04/26/2024",
        "2024-04-19",
        None,
    ]
    return {
        "scored_items": scored_items,
        "action_log": action_log,
        "training_rows": _add_duplicates(
            rng, [_generate_answered_item(rng, days_back) for _ in range(1200)]
        ),
        "presplit_train": _generate_presplit_rows(rng, 300, [50, 51, 60, 70]),
        "presplit_test": _generate_presplit_rows(rng, 100, [0, 50, 51]),
        "candidate_items": [
            _generate_answered_item(rng, [-2])
            | {"candidate_id": i, "club_nbr": rng.choice([1, 2, 99])}
            for i in range(60)
        ],
        "holdout_scores": holdout,
        "model_versions": registry,
        "published_cutoffs": [
            dict(
                club_nbr=store,
                nosales_club_thresh=cutoff,
                cancelled_club_thresh=cutoffs[6 - store],
            )
            for store, cutoff in cutoffs.items()
        ],
        "threshold_history": [
            dict(
                club_nbr=rng.randrange(9),
                nosales=rng.choice(_SCORES),
                update_ts=timestamp,
            )
            for timestamp in rng.choices(timestamps, k=120)
        ],
        "export_lines": _make_export_lines(),
        # Arrivals on a Sunday deadline, just after it, duplicated, and long after the last deadline.
        "training_arrivals": [
            dict(
                log_id=log_id,
                arrived_ts=datetime(2024, 4, 21, 16, tzinfo=UTC) + timedelta(days),
            )
            for log_id, days in [(0, 0), (1, 1e-6), (2, 30), (2, 8), (3, 30)]
        ],
    }


def generate_learnable_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case tables with a larger training set where high ``oh_qty`` predicts action."""
    rng = random.Random(seed)
    rows = [_generate_answered_item(rng, list(range(200))) for _ in range(4000)]
    for row in rows:
        if rng.random() < 0.7:
            has_high_stock = (row["oh_qty"] or 0) > 600
            row["event_note"] = (
                rng.choice([PICKLIST, ON_HANDS]) if has_high_stock else NO_ACTION
            )
    return generate_edge_case_tables(seed) | {
        "training_rows": _add_duplicates(rng, rows)
    }
