"""Test that streams match batch results despite reordering, duplicates, failures and restarts."""

import os
import random
import time
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, nullif

from stillshelf.concurrency import run_concurrently
from stillshelf.operators.merge import build_value_filter
from stillshelf.outcomes import NO_ACTION
from stillshelf.plans import cutoffs_sql
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import PUBLISHED_CUTOFFS
from stillshelf.streaming import (
    answers,
    answers_sql,
    debounce,
    debounce_sql,
    pairs,
    pairs_sql,
)
from stillshelf.streaming.follow import run_stream
from stillshelf.streaming.keyed import store_winners
from stillshelf.streaming.live_cutoffs import stream_store_cutoffs
from stillshelf.streaming.runtime import read_input_stream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import Stopped, track_rows_read, fail_before_commit
from tests.tables import (
    NOON,
    make_answer_event,
    generate_edge_case_tables,
    make_scored_item,
    write_table_file,
    write_tables,
)

WEEK_SECONDS = 7 * 86_400
MANY_STORES = [*range(6000), *range(90_000, 96_000)]

# Stream name -> (result table accessor, last table committed in each batch, reference SQL).
STREAMS = {
    "ingest": (answers.landed_answers_table, "answers", answers_sql.LANDED_ANSWERS),
    "latest": (
        answers.latest_answers_table,
        "latest_answers",
        answers_sql.LATEST_ANSWERS,
    ),
    "counts": (
        answers.answer_counts_table,
        "answer_counts",
        answers_sql.DAILY_ANSWER_COUNTS,
    ),
    "debounce": (debounce.click_gaps, "click_gaps", debounce_sql.CLICK_GAPS),
    "pairs": (pairs.labelled_scores, "labelled_scores", pairs_sql.LABELLED_SCORES),
    "cutoffs": (
        Outputs.published_cutoffs.fget,
        "published_cutoffs",
        cutoffs_sql.PUBLISHED_CUTOFFS,
    ),
}
REPLAYS = {
    "ingest": answers.stream_log_ingest,
    "latest": answers.stream_latest_action,
    "counts": answers.stream_outcome_counts,
    "debounce": debounce.stream_debounce,
    "pairs": pairs.stream_match_actions,
    "cutoffs": stream_store_cutoffs,
}


@pytest.fixture
def deliver(spark, tmp_path, out) -> Callable:
    """Provide a function that writes one file per input table and runs a stream until caught up."""
    landing_dir = tmp_path / "landing"
    file_numbers = iter(range(100))

    def write_and_run(
        name: str, events: list[dict], scored_items: list[dict] = ()
    ) -> None:
        filename = f"{next(file_numbers)}.parquet"
        write_table_file(
            landing_dir / "action_log.parquet" / filename, "action_log", events
        )
        write_table_file(
            landing_dir / "scored_items.parquet" / filename,
            "scored_items",
            list(scored_items),
        )
        run_stream(spark, str(landing_dir), out, name, as_of=DEFAULT_JOB_DATE)

    return write_and_run


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_and_duplicate_events_across_restart(
    spark, awkward_data, out, deliver, name
):
    get_result_table, last_table, expected_sql = STREAMS[name]
    tables = generate_edge_case_tables()
    log = tables["action_log"]
    scored_items = tables["scored_items"]
    early_items, late_items = (
        (scored_items, [])
        if name == "cutoffs"
        else (scored_items[:900], scored_items[800:])
    )

    deliver(name, log[:500], early_items)
    with fail_before_commit(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(name, log[500:1100])
    deliver(name, log[1100:] + random.Random(1).sample(log, 200), late_items)
    assert_matches_sql(
        get_result_table(Outputs(spark, out)).read(), expected_sql, awkward_data
    )


@pytest.mark.parametrize("name", STREAMS)
def test_batches_without_answers_produce_empty_table(spark, out, deliver, name):
    for log_id in (1, 2):
        deliver(name, [make_answer_event(log_id, 5, 0, event_txt="item_scan")])
    assert STREAMS[name][0](Outputs(spark, out)).read().isEmpty()


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path, out):
    for log_id in range(6):
        file = tmp_path / "action_log.parquet" / f"{log_id}.parquet"
        write_table_file(file, "action_log", [make_answer_event(log_id, 5, log_id)])
    for _ in range(2):
        assert answers.stream_log_ingest(spark, str(tmp_path), out).count() == 6
    assert len(list(Path(out).glob("checkpoints/answers/commits/[0-9]*"))) == 3
    assert not Path(out, "landing").exists()


def test_resumed_replay_reads_new_file_with_month_old_mtime(
    spark, awkward_data, tmp_path
):
    tables = generate_edge_case_tables()
    log = tables["action_log"]
    old_mtime = time.time() - 30 * 86_400

    def check_resumed_replay(name: str, num_files: int) -> None:
        data_dir = tmp_path / f"{name}-{num_files}"
        out = f"{tmp_path}/{name}-{num_files}/out"
        write_table_file(
            data_dir / "scored_items.parquet", "scored_items", tables["scored_items"]
        )
        for n in range(num_files):
            write_table_file(
                data_dir / f"action_log.parquet/{n}.parquet",
                "action_log",
                log[n:800:num_files],
            )
        REPLAYS[name](spark, str(data_dir), out)
        write_table_file(
            late_file := data_dir / "action_log.parquet/late.parquet",
            "action_log",
            log[800:],
        )
        os.utime(late_file, (old_mtime, old_mtime))
        assert_matches_sql(
            REPLAYS[name](spark, str(data_dir), out), STREAMS[name][2], awkward_data
        )

    cases = [*zip(REPLAYS, [3, 1, 2, 1, 2, 1]), ("latest", 2), ("latest", 3)]
    run_concurrently(spark, *(partial(check_resumed_replay, *case) for case in cases))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replay_ingests_rows_added_to_file_or_catalog_table(
    spark, tmp_path, out, in_catalog
):
    file = tmp_path / "action_log.parquet"
    source = "catalog:global_temp" if in_catalog else str(tmp_path)
    for row_count in (4, 5, 5):
        write_table_file(
            file,
            "action_log",
            [make_answer_event(log_id, 5, log_id) for log_id in range(row_count)],
        )
        spark.read.parquet(str(file)).createOrReplaceGlobalTempView("action_log")
        assert answers.stream_log_ingest(spark, source, out).count() == row_count
    assert len(list(Path(out).glob("checkpoints/answers/commits/[0-9]*"))) == 3


def test_stream_join_reads_each_sides_state_once_per_batch(spark, out, deliver):
    deliver(
        "pairs",
        [make_answer_event(1, 5, 0), make_answer_event(2, None, 0)],
        [make_scored_item(5, 0.5), make_scored_item(7, 0.7)],
    )
    with track_rows_read() as rows_read:
        deliver(
            "pairs",
            [make_answer_event(1, 5, 0), make_answer_event(3, 7, 0)],
            [make_scored_item(5, 0.5), make_scored_item(None, 0.6)],
        )
    assert (
        sum(
            row_count
            for file, row_count in rows_read.items()
            if "/state/paired_" in str(file)
        )
        == 4
    )
    result_df = pairs.labelled_scores(Outputs(spark, out)).read()
    assert_rows_equal(
        result_df.select("log_id", "raw_score"), [(1, 0.5), (2, 0.6), (3, 0.7)]
    )
    for side in ("answers", "listings"):
        assert spark.read.parquet(f"{out}/state/paired_{side}").count() == 3


def test_answers_are_partitioned_by_local_date(out, deliver):
    deliver(
        "ingest",
        [
            make_answer_event(1, 5, 0),
            make_answer_event(2, 5, 16 * 3600),
            make_answer_event(3, 5, 18 * 3600),
        ],
    )
    partitions = sorted(path.name for path in Path(out, "answers").glob("central_dt=*"))
    assert partitions == ["central_dt=2024-04-02", "central_dt=2024-04-03"]


def test_batch_rewrites_only_file_containing_updated_answer(spark, out, deliver):
    latest_table = answers.latest_answers_table(Outputs(spark, out))
    deliver("latest", [make_answer_event(1, 5, 0), make_answer_event(2, 6, 86_400)])
    target_file, next_day_file = latest_table.stored.files()
    deliver("latest", [make_answer_event(9, 5, 0, club_nbr=2)])
    (other_store_file,) = latest_table.stored.files().keys() - {
        target_file,
        next_day_file,
    }
    deliver("latest", [make_answer_event(3, 5, 3 * WEEK_SECONDS)])
    assert {
        target_file,
        next_day_file,
        other_store_file,
    } - latest_table.stored.files().keys() == {target_file}
    deliver("latest", [make_answer_event(4, 5, -WEEK_SECONDS)])
    assert_rows_equal(
        spark.read.parquet(f"{out}/latest_answers").select("log_id"), [(2,), (3,), (9,)]
    )


@pytest.mark.parametrize("stores", [[7], [3, 90, None], list(range(40, 60))])
def test_batch_store_filter_skips_most_unrelated_rows_in_scan(
    spark, table, out, stores
):
    history_table = answers.daily_event_table(Outputs(spark, out), "history")
    store_col = nullif(col("id") % 200, lit(0)).alias("club_nbr")
    events_df = spark.range(400_000).select(
        "id", store_col, lit(NOON).alias("event_ts")
    )
    history_table.add_new(events_df, ["id"])
    batch_df = table("club_nbr bigint", [(store,) for store in stores])
    filtered_df = history_table.read().filter(answers.batch_store_filter(batch_df))
    assert filtered_df.toArrow().num_rows == 2000 * len(stores)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 80_000


@pytest.mark.parametrize(
    "values, passed",
    [
        ([], []),
        ([1, 1, 3], [1, 3]),
        ([1, 3, 9, None], [1, 2, 3, 9]),
        (MANY_STORES, MANY_STORES),
    ],
)
def test_value_filter_excludes_largest_gaps_between_values(
    spark, table, values, passed
):
    value_filter = build_value_filter(
        table("id bigint", [(value,) for value in values]), "id", most=2
    )
    assert_rows_equal(
        spark.range(99_000).filter(value_filter), [(value,) for value in passed]
    )


def test_fifty_batches_leave_only_current_rows_on_disk(spark, configure, tmp_path, out):
    configure({"spark.sql.shuffle.partitions": "1"})
    for log_id in range(50):
        file = tmp_path / "action_log.parquet" / f"{log_id:02}.parquet"
        write_table_file(
            file, "action_log", [make_answer_event(log_id, log_id % 2, log_id)]
        )
    log_stream = read_input_stream(
        spark, str(tmp_path), "action_log", files_per_batch=1
    )
    answers.start_latest_action(log_stream, Outputs(spark, out)).awaitTermination()
    on_disk_df = spark.read.parquet(*map(str, Path(out).rglob("*.parquet")))
    assert_rows_equal(on_disk_df.select("log_id"), [(48,), (49,)])


@pytest.mark.parametrize("name", ["latest", "debounce"])
def test_rows_read_by_multi_store_batch_do_not_grow_with_history(spark, tmp_path, name):
    def make_events(days_ago: int, item: int, seconds: int = 0) -> list[dict]:
        offset_seconds = seconds - days_ago * 86_400
        run_id = None if item == 0 else f"run-{days_ago}"
        return [
            make_answer_event(
                next(log_ids), item, offset_seconds, club_nbr=n, ds_uuid=run_id
            )
            for n in range(1200)
        ]

    def measure_rows_read(history_days: int) -> int:
        data_dir = tmp_path / str(history_days)
        out = f"{tmp_path}/{history_days}/out"
        # Item 0 has no scoring run, so its key repeats every day.
        history = [
            event
            for day in range(history_days)
            for item in (0, 1)
            for event in make_events(day, item)
        ]
        write_table_file(
            data_dir / "action_log.parquet/0.parquet", "action_log", history
        )
        run_stream(spark, str(data_dir), out, name)
        batch = (
            make_events(-1, 0)
            + make_events(-1, 1)
            + make_events(1, 1, 3)
            + make_events(1, 1, -3)
            + history[:9]
        )
        write_table_file(data_dir / "action_log.parquet/1.parquet", "action_log", batch)
        with track_rows_read() as rows_read:
            run_stream(spark, str(data_dir), out, name)
        full_data_dir = write_tables(data_dir / "whole", action_log=history + batch)
        assert_matches_sql(
            STREAMS[name][0](Outputs(spark, out)).read(),
            STREAMS[name][2],
            full_data_dir,
        )
        return rows_read.total()

    log_ids = count()
    assert 0 < measure_rows_read(3) == measure_rows_read(30)


def test_new_keys_and_stale_events_read_no_history_and_missing_state_raises(
    spark, out, deliver
):
    deliver("latest", [make_answer_event(1, 5, 0)])
    with track_rows_read() as rows_read:
        deliver(
            "latest",
            [
                make_answer_event(1, 5, 0),
                make_answer_event(2, 5, -9),
                make_answer_event(3, 6, 0),
                make_answer_event(4, 6, 9),
            ],
        )
    assert not rows_read
    Path(out, "checkpoints").rename(Path(out, "mislaid"))
    with pytest.raises(FileNotFoundError, match="has no state"):
        deliver("latest", [])
    assert_rows_equal(
        spark.read.parquet(f"{out}/latest_answers").select("log_id"), [(1,), (4,)]
    )


def test_batch_written_just_before_failure_is_not_written_again(
    spark, out, deliver, monkeypatch
):
    def write_then_fail(*args, **kwargs) -> None:
        store_winners(*args, **kwargs)
        raise Stopped

    with monkeypatch.context() as patches, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patches.setattr(answers, "store_winners", write_then_fail)
        deliver("latest", [make_answer_event(1, 5, 0), make_answer_event(2, 6, 0)])
    deliver("latest", [make_answer_event(3, 6, 9)])
    assert_rows_equal(
        spark.read.parquet(f"{out}/latest_answers").select("log_id"), [(1,), (3,)]
    )


def test_late_click_rewrites_only_file_containing_next_click(spark, out, deliver):
    gaps_table = debounce.click_gaps(Outputs(spark, out))
    deliver(
        "debounce",
        [
            make_answer_event(1, 5, 0),
            make_answer_event(2, 5, 4 * WEEK_SECONDS + 60),
            make_answer_event(3, 5, 6 * WEEK_SECONDS),
        ],
    )
    first_file, _, last_file = gaps_table.stored.files()
    deliver("debounce", [make_answer_event(4, 5, 2 * WEEK_SECONDS + 58)])
    assert {first_file, last_file} < set(gaps_table.stored.files())
    assert_rows_equal(
        gaps_table.read().select("log_id", "previous_ts", "spurious"),
        [
            (1, None, False),
            (4, NOON, False),
            (2, NOON + timedelta(weeks=2, seconds=58), True),
            (3, NOON + timedelta(weeks=4, seconds=60), False),
        ],
    )


def test_gaps_are_correct_after_each_batch_of_out_of_order_clicks(spark, table, out):
    rng = random.Random(6)
    outputs = Outputs(spark, out)
    seen_events = []
    for first_id in range(0, 30, 5):
        batch = [
            (
                first_id + i,
                1,
                rng.choice("abc"),
                NOON + timedelta(days=3 * rng.randrange(40)),
            )
            for i in range(5)
        ]
        schema = "log_id bigint, club_nbr bigint, event_user string, event_ts timestamp"
        seen_events = sorted(
            seen_events + batch, key=lambda event: (event[3], event[0])
        )
        active_days = debounce.get_active_days(table(schema, seen_events))
        debounce.merge_clicks(outputs, table(schema, batch), active_days)
        expected, last_ts_by_user = [], {}
        for log_id, _, user, event_ts in seen_events:
            expected.append((log_id, last_ts_by_user.get(user)))
            last_ts_by_user[user] = event_ts
        assert_rows_equal(
            debounce.click_gaps(outputs).read().select("log_id", "previous_ts"),
            expected,
        )


def test_late_events_update_and_delete_published_cutoffs(spark, table, out, deliver):
    published_table = Outputs(spark, out).published_cutoffs
    published_table.replace(table(PUBLISHED_CUTOFFS, [(9, 0.5, 0.5)]))
    scored_items = [make_scored_item(5, 0.2), make_scored_item(6, 0.8)]
    initial_events = [make_answer_event(1, 5, 0), make_answer_event(2, 6, 60)]
    for store in (2, 3):
        scored_items.append(make_scored_item(5, 0.4, club_nbr=store))
        initial_events.append(make_answer_event(store + 1, 5, 0, club_nbr=store))
    deliver("cutoffs", initial_events, scored_items)
    assert_rows_equal(
        published_table.read(), [(1, 0.2, None), (2, 0.4, None), (3, 0.4, None)]
    )

    # Store 1 retracts an answer. Store 2's only matched answer is reclassified as a rapid click.
    deliver(
        "cutoffs",
        [
            make_answer_event(5, 5, 600, NO_ACTION),
            make_answer_event(6, 7, -2, club_nbr=2),
        ],
    )
    assert_rows_equal(published_table.read(), [(1, 0.8, None), (3, 0.4, None)])


def test_cutoff_stream_rejects_scored_items_with_duplicate_join_key(deliver):
    duplicate_items = [
        make_scored_item(6, 0.5, club_nbr=2),
        make_scored_item(6, 0.5, club_nbr=2, run_date=date(2024, 4, 2)),
    ]
    with pytest.raises(ValueError, match="match key repeats"):
        deliver("cutoffs", [make_answer_event(1, 5, 0)], duplicate_items)
