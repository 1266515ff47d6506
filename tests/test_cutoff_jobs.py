"""Tests for cutoff, worklist and promotion job outputs, including failures and reruns."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from stillshelf.operators.gathering import gather_by
from stillshelf.operators.joins import join_stored_one_to_one
from stillshelf.operators.registry import decision, register_version, with_serving
from stillshelf.plans import (
    cutoffs,
    cutoffs_sql,
    evaluation,
    exchange,
    matching,
    matching_sql,
    promotion,
    promotion_sql,
    publishing,
    publishing_sql,
)
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import MODEL_VERSIONS, PUBLISHED_CUTOFFS
from stillshelf.sources.tables import Table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import Stopped, fail_before_commit
from tests.tables import make_answer_event, make_scored_item, write_tables


def write_single_store_tables(data_dir: Path, *scored_items: dict) -> str:
    return write_tables(
        data_dir,
        action_log=[make_answer_event(1, 5, 0)],
        scored_items=list(scored_items),
    )


def test_failed_or_interrupted_run_preserves_published_cutoffs(spark, tmp_path, out):
    cutoffs_table = Outputs(spark, out).published_cutoffs
    cutoffs.cutoff_job(
        spark,
        write_single_store_tables(tmp_path / "old", make_scored_item(5, 0.25)),
        out,
    )
    (file,) = Path(out, "published_cutoffs").glob("*.csv")
    assert (
        file.read_text()
        == "club_nbr,nosales_club_thresh,cancelled_club_thresh\n1,0.25,\n"
    )
    intermediate_tables = {
        "clean_log",
        "clean_lists",
        "matches",
        "segment_cutoffs",
        "shrunk_cutoffs",
    }
    assert {path.name for path in Path(out).glob("[a-z]*")} == {
        *intermediate_tables,
        "published_cutoffs",
    }

    unmatched_duplicates = [
        make_scored_item(6, 0.5),
        make_scored_item(6, 0.5, run_date=date(2024, 4, 2)),
    ]
    with pytest.raises(Exception, match="match key repeats"):
        cutoffs.cutoff_job(
            spark,
            write_single_store_tables(tmp_path / "bad", *unmatched_duplicates),
            out,
        )
    new_data_dir = write_single_store_tables(
        tmp_path / "new", make_scored_item(5, 0.75)
    )
    with fail_before_commit("published_cutoffs"), pytest.raises(Stopped):
        cutoffs.cutoff_job(spark, new_data_dir, out)
    assert_rows_equal(cutoffs_table.read(), [(1, 0.25, None)])

    assert_rows_equal(cutoffs.cutoff_job(spark, new_data_dir, out), [(1, 0.75, None)])
    assert_rows_equal(
        publishing.store_cutoffs(spark, new_data_dir, out, 1), [(1, 0.75, None)]
    )


def test_duplicate_join_key_fails_without_writing_matches(spark, tmp_path, out):
    data_dir = write_single_store_tables(
        tmp_path / "in",
        make_scored_item(5, 0.5),
        make_scored_item(5, 0.5, run_date=date(2024, 4, 2)),
    )
    with pytest.raises(Exception, match="match key repeats"):
        matching.matched_actions(spark, data_dir, out)
    assert not Outputs(spark, out).table("matches").exists()
    assert not list(Path(out).rglob("*.parquet"))


def test_backfill_resumes_and_redo_overwrites_only_requested_week(
    spark, awkward_data, out
):
    history = Outputs(spark, out).sliced("cutoff_history", "as_of_date")
    with fail_before_commit("cutoff_history", after=3), pytest.raises(Stopped):
        cutoffs.cutoff_backfill_job(spark, awkward_data, out)
    committed_files = set(history.files())
    committed_weeks = history.slices()
    cutoffs.cutoff_backfill_job(spark, awkward_data, out)
    all_files = set(history.files())
    assert len(committed_weeks) == 3 and committed_files < all_files

    week = date(2024, 4, 19)
    result_df = cutoffs.cutoff_backfill_job(
        spark, awkward_data, out, week, week, redo=True
    )
    replaced_files = all_files - set(history.files())
    assert {file.partition("/")[0] for file in replaced_files} == {f"as_of_date={week}"}
    assert_matches_sql(result_df, cutoffs_sql.CUTOFF_HISTORY, awkward_data)


def test_backfill_week_shuffles_each_join_side_once(
    spark, awkward_data, out, monkeypatch, capsys
):
    materialize = cutoffs.materialize
    captured_dfs = []
    week = date(2024, 4, 19)
    monkeypatch.setattr(
        cutoffs, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    cutoffs.cutoff_backfill_job(spark, awkward_data, out, week, week)
    captured_dfs[-1].collect()
    captured_dfs[-1].explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("- Exchange ") == 2


def test_backfill_with_skewed_store_matches_sql(spark, awkward_data, monkeypatch):
    log_df = spark.read.parquet(f"{awkward_data}/action_log.parquet")
    gather_with_low_limit = partial(gather_by, rows_per_task=log_df.count() // 3)
    _, (skewed_df,) = gather_with_low_limit([log_df], "club_nbr")
    assert_rows_equal(skewed_df.select("club_nbr").distinct(), [(1,)])
    monkeypatch.setattr(cutoffs, "gather_by", gather_with_low_limit)
    result_df = cutoffs.cutoff_backfill_job(spark, awkward_data)
    assert_matches_sql(result_df, cutoffs_sql.CUTOFF_HISTORY, awkward_data)


def test_cutoff_job_shuffles_log_once_and_avoids_sort_aggregate(
    spark, awkward_data, out, monkeypatch, capsys
):
    original_stage, staged_dfs = Table.stage, {}

    def spy_stage(table: Table, df, **metadata):
        staged_dfs[Path(table.path).name] = df
        return original_stage(table, df, **metadata)

    monkeypatch.setattr(Table, "stage", spy_stage)
    cutoffs.cutoff_job(spark, awkward_data, out)
    staged_dfs["clean_log"].explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1
    staged_dfs["matches"].explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert_matches_sql(
        staged_dfs["clean_log"], matching_sql.CLEAN_ACTION_LOG, awkward_data
    )
    assert_matches_sql(
        staged_dfs["matches"], matching_sql.MATCHED_ACTIONS, awkward_data
    )


def test_log_cleaning_with_skewed_store_matches_sql(spark, awkward_data, monkeypatch):
    log_df = spark.read.parquet(f"{awkward_data}/action_log.parquet")
    monkeypatch.setattr(
        matching, "gather_by", partial(gather_by, rows_per_task=log_df.count() // 3)
    )
    cleaned_df = matching.clean_log_by_store(log_df, matching.DEFAULT_JOB_DATE)
    assert_matches_sql(cleaned_df, matching_sql.CLEAN_ACTION_LOG, awkward_data)


def test_hash_collision_is_not_treated_as_duplicate_key(table):
    # A plain hash skips nulls, so these two distinct keys collide.
    left_df = table("a int, b int, ours string", [(1, None, "p"), (None, 1, "q")])
    right_df = table("a int, b int, theirs string", [(None, 1, "r")])
    for df in (left_df, left_df.filter("a IS NULL")):
        assert_rows_equal(
            join_stored_one_to_one(df, right_df, ["a", "b"]), [(None, 1, "q", "r")]
        )


def test_threshold_refresh_is_idempotent(spark, awkward_data, out):
    publishing.threshold_refresh_job(spark, awkward_data, out)
    rerun_df = publishing.threshold_refresh_job(spark, awkward_data, out)
    assert_matches_sql(rerun_df, publishing_sql.REFRESHED_CUTOFFS, awkward_data)
    csv_df = spark.read.csv(f"{out}/published_cutoffs", PUBLISHED_CUTOFFS, header=True)
    assert_rows_equal(csv_df.select(*rerun_df.columns), collect_rows(rerun_df))


def test_worklist_overwrites_only_partitions_for_input_dates(spark, tmp_path, out):
    def run_worklist(name: str, scores: dict[int, float]) -> None:
        items = [
            make_scored_item(5, score, run_date=date(2024, 4, day))
            for day, score in scores.items()
        ]
        cutoff_rows = [{"club_nbr": 1, "nosales_club_thresh": 0.5}]
        data_dir = write_tables(
            tmp_path / name, scored_items=items, published_cutoffs=cutoff_rows
        )
        publishing.daily_worklist(spark, data_dir, out)

    run_worklist("first", {1: 0.6, 2: 0.6, 3: 0.6})
    run_worklist("second", {2: 0.9, 3: 0.1})
    worklists_df = spark.read.parquet(f"{out}/worklists")
    expected = [(date(2024, 4, 1), 0.6), (date(2024, 4, 2), 0.9)]
    assert_rows_equal(worklists_df.select("run_date", "raw_score"), expected)


def test_metrics_job_is_idempotent(spark, awkward_data, out):
    first_run_rows = collect_rows(evaluation.metrics_job(spark, awkward_data, out))
    assert_rows_equal(evaluation.metrics_job(spark, awkward_data, out), first_run_rows)
    assert_rows_equal(spark.read.parquet(f"{out}/metrics"), first_run_rows)


def test_csv_export_overwrites_previous_output(spark, awkward_data, out):
    for _ in range(2):
        exported_df = exchange.csv_round_trip(spark, awkward_data, out)
    csv_df = spark.read.csv(
        f"{out}/training_rows_csv", header=True, escape='"', multiLine=True
    )
    assert csv_df.count() == exported_df.count()


def test_malformed_lines_are_quarantined_with_file_name_and_text(
    spark, awkward_data, out
):
    exchange.csv_ingest(spark, awkward_data, out)
    quarantined_df = spark.read.parquet(f"{out}/ingested_lines/status=quarantined")
    assert quarantined_df.count() == 10
    assert ("a.csv", "11,2024-02-29,7,a,b,1,1") in collect_rows(
        quarantined_df["file_name", "line_text"]
    )


def test_restarted_promotion_reuses_saved_decisions(spark, awkward_data, out):
    with fail_before_commit("model_versions"), pytest.raises(Stopped):
        promotion.promotion_job(spark, awkward_data, out)
    decisions_table = Outputs(spark, out).table(
        f"promotion_decisions/{matching.DEFAULT_JOB_DATE}"
    )
    for _ in range(2):
        registry_df = promotion.promotion_job(spark, awkward_data, out)
        assert_matches_sql(registry_df, promotion_sql.PROMOTED_REGISTRY, awkward_data)
    assert decisions_table.writes() == 1


def test_auc_threshold_is_inclusive_and_ties_promote_challenger(table):
    cases = [
        (0.69, 0.75, "rejected"),
        (None, None, "rejected"),
        (0.7, 0.75, "accepted"),
        (0.75, 0.75, "promoted"),
        (0.7, None, "promoted"),
    ]
    auc_df = table("new double, old double", [case[:2] for case in cases])
    assert_rows_equal(auc_df.select("*", decision(auc_df["new"], auc_df["old"])), cases)


@pytest.mark.parametrize(
    "name, run_id, auc, added",
    [
        ("a", "new", 0.69, []),
        ("a", "new", None, []),
        ("a", "new", 0.75, [("a", 4, "None", False)]),
        ("a", "new", 0.8, [("a", 4, "Production", True)]),
        ("b", "new", 0.7, [("b", 1, "Production", True)]),
        ("a", "a3", 0.99, []),
    ],
)
def test_register_version(table, name, run_id, auc, added):
    versions = [
        ("a1", "a", 1, "Production", 0.9),
        ("a2", "a", 2, "Production", 0.8),
        ("a3", "a", 3, "None", 0.95),
    ]
    registry_df = with_serving(
        register_version(table(MODEL_VERSIONS, versions), name, run_id, auc)
    )
    assert registry_df.count() == len(versions) + len(added)
    assert_rows_equal(
        registry_df.filter("run_id = 'new'").drop("run_id", "stack_auc"), added
    )
