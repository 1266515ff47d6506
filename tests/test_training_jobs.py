"""End-to-end tests for the training jobs, checking holdout metrics and output artifacts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, weekday

from stillshelf.functions.notes_sql import IS_CLASS, nan_to_null_sql
from stillshelf.ml.deep import DeepNetworkModel
from stillshelf.ml.inputs import (
    STAGE1_FEATURES,
    prepare_examples,
    with_class_probabilities,
    with_features,
)
from stillshelf.ml.learners import LEARNERS, Settings, count_class_sizes, fit_forest
from stillshelf.ml.stack import StackedModel
from stillshelf.ml.store import SavedModel
from stillshelf.operators.rates import stored_rates
from stillshelf.outcomes import NO_ACTION, NOTES, PROBABILITY_COLUMNS
from stillshelf.plans import (
    branches,
    curves,
    cutoffs_sql,
    experiments,
    presplit,
    scoring,
    serving,
    training,
    weekly,
)
from stillshelf.plans.features import ROW_KEY, SNAPSHOTS_TABLE
from stillshelf.plans.features_sql import CLEAN_TRAINING_ROWS
from stillshelf.plans.presplit_sql import COMBINED_ROWS
from stillshelf.plans.publishing_sql import RECENT_THRESHOLDS
from stillshelf.plans.splits import read_splits
from stillshelf.plans.splits_sql import SPLIT
from stillshelf.plans.training import (
    LATEST_MODEL,
    STACKED_MODEL,
    STAGE1_MODELS,
    TrainingOptions,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import PUBLISHED_CUTOFFS
from stillshelf.streaming import live_scoring
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    pairwise_auc,
    collect_rows,
    run_sql,
)
from tests.faults import Stopped, fail_at_rename, fail_before_commit
from tests.tables import (
    ON_HANDS,
    PICKLIST,
    generate_learnable_tables,
    make_scored_item,
    write_tables,
)

SPLIT_ROWS_SQL = f"SELECT *, {SPLIT} AS split FROM ({CLEAN_TRAINING_ROWS})"
SERVING_OUTPUTS = (LATEST_MODEL, SNAPSHOTS_TABLE, "published_cutoffs")


@pytest.fixture(scope="module")
def started_jobs(request, spark, small_data, tmp_path_factory):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    markers = [item.get_closest_marker("job") for item in request.session.items]
    output_dirs = {
        mark.args[0]: str(tmp_path_factory.mktemp("job")) for mark in markers if mark
    }
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        job: (pool.submit(job, spark, small_data, out), out)
        for job, out in output_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def finished(request, spark, started_jobs) -> tuple[DataFrame, Outputs]:
    """Wait for the job in the test's ``job`` marker and return its result and outputs."""
    future, out = started_jobs[request.node.get_closest_marker("job").args[0]]
    return future.result(), Outputs(spark, out)


job_marker = pytest.mark.job.with_args


def assert_valid_probabilities(scored_df: DataFrame) -> None:
    probabilities = np.array(
        collect_rows(scored_df.select(*PROBABILITY_COLUMNS)), float
    )
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-6)


def check_held_out_auc(
    scored_df: DataFrame, data_dir: str, rows_sql: str = SPLIT_ROWS_SQL
) -> float:
    """Assert that exactly the test split is scored, with an AUC of at least 0.7; return the AUC."""
    columns = [*ROW_KEY, "event_note"]
    test_split_sql = (
        f"SELECT {', '.join(columns)} FROM ({rows_sql}) WHERE split = 'test'"
    )
    assert_matches_sql(scored_df.select(*columns), test_split_sql, data_dir)
    assert_valid_probabilities(scored_df)
    scored_pdf = scored_df.toPandas()
    rank_score = scored_pdf.p_add_to_picklist + scored_pdf.p_update_ohq
    auc = pairwise_auc(rank_score, scored_pdf.event_note.isin([PICKLIST, ON_HANDS]))
    assert auc >= 0.7
    return auc


def count_labelled_rows(data_dir: str, condition: str) -> int:
    sql = f"SELECT count(*) FROM ({SPLIT_ROWS_SQL}) WHERE {IS_CLASS} AND {condition}"
    return run_sql(sql, data_dir)[1][0][0]


def assert_cutoffs_match_scores(
    outputs: Outputs, stores: list[tuple], tmp_path: Path
) -> None:
    """Assert that the (store, cancelled cutoff) rows are published with the model's cutoffs."""
    scored_df = outputs.table("scored_test").read().withColumn("run_id", lit("new"))
    data_dir = write_tables(tmp_path, holdout_scores=scored_df.toArrow().to_pylist())
    model_cutoffs = {
        store: cutoff for _, store, _, cutoff in run_sql(RECENT_THRESHOLDS, data_dir)[1]
    }
    expected = [
        (store, model_cutoffs.get(store), cancelled) for store, cancelled in stores
    ]
    assert model_cutoffs
    assert_rows_equal(outputs.published_cutoffs.read(), expected, tolerance=0)


def get_published_stores(data_dir: str) -> list[tuple]:
    return run_sql(
        "SELECT club_nbr, cancelled_club_thresh FROM published_cutoffs", data_dir
    )[1]


@job_marker(training.training_job)
def test_training_job_saves_evaluates_publishes_and_registers(
    spark, small_data, finished, tmp_path
):
    scored_df, outputs = finished
    auc = check_held_out_auc(scored_df, small_data)
    assert_cutoffs_match_scores(outputs, get_published_stores(small_data), tmp_path)
    assert (
        training.load_stage1(spark, outputs.path(STAGE1_MODELS)).keys()
        == LEARNERS.keys()
    )

    latest_model = SavedModel(spark, outputs.path(LATEST_MODEL))
    assert latest_model.notes()["stack_auc"] == pytest.approx(auc)
    columns = [*ROW_KEY, *PROBABILITY_COLUMNS]
    rescored_df = latest_model.load(StackedModel).transform(read_splits(outputs).test)
    assert_rows_equal(
        rescored_df.select(*columns),
        collect_rows(scored_df.select(*columns)),
        tolerance=0,
    )

    initial_registry_df = read_input(spark, small_data, "model_versions")
    versions = sorted(
        initial_registry_df.where("name = 'shelf_prod'").collect(),
        key=lambda row: row.version,
    )
    production_version = [row for row in versions if row.stage == "Production"][-1]
    stage = "None" if (production_version.stack_auc or 0) > auc else "Production"
    added_df = outputs.registry.read().exceptAll(initial_registry_df)
    assert_rows_equal(
        added_df.drop("run_id"), [("shelf_prod", versions[-1].version + 1, stage, auc)]
    )
    registered_path = outputs.path(
        f"{training.REGISTERED_MODELS}/{added_df.first().run_id}"
    )
    assert SavedModel(spark, registered_path).exists()


def test_learns_synthetic_signal_from_edge_case_rows_and_scores_candidates(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path, **generate_learnable_tables())
    renamed_dir = write_tables(tmp_path / "renamed", **generate_learnable_tables())
    Path(renamed_dir, "training_rows.parquet").rename(f"{renamed_dir}/answers.parquet")
    options = TrainingOptions(training_table="answers")
    check_held_out_auc(
        training.training_job(spark, renamed_dir, out, options), data_dir
    )
    output_columns = spark.read.parquet(f"{out}/scored_test").columns
    assert {"item_nbr", "item_desc", *STAGE1_FEATURES} < set(output_columns)
    scored_df = scoring.score_job(
        spark, data_dir, out, f"{out}/{LATEST_MODEL}", f"{out}/{SNAPSHOTS_TABLE}"
    )
    assert_valid_probabilities(scored_df)
    joined_pdf = scored_df.join(
        read_input(spark, data_dir, "candidate_items"), "candidate_id"
    ).toPandas()
    assert pairwise_auc(joined_pdf.raw_score, joined_pdf.oh_qty > 600) >= 0.7


def test_run_below_min_auc_is_not_registered(spark, small_data, out):
    run = training.TrainingRun(saved=None, scored=None, aucs={"stack": 0.699})
    outputs = Outputs(spark, out)
    assert not training.stage_registration(
        run, "shelf_prod", "weak", small_data, outputs
    )
    assert not Path(out).exists()


@job_marker(
    partial(
        training.training_job_prod,
        options=TrainingOptions(stage1="load", stage2="load"),
    )
)
def test_production_mode_fits_all_rows_and_registers_nothing(
    spark, small_data, finished, tmp_path
):
    scored_df, outputs = finished
    check_held_out_auc(scored_df, small_data)
    assert_rows_equal(
        scored_df.select("stage2_rows").distinct(),
        [(count_labelled_rows(small_data, "true"),)],
    )
    assert_cutoffs_match_scores(outputs, get_published_stores(small_data), tmp_path)
    assert [path.name for path in Path(outputs.path("models")).glob("[a-z]*")] == [
        "latest"
    ]
    assert "stack_auc" not in SavedModel(spark, outputs.path(LATEST_MODEL)).notes()
    assert not outputs.registry.exists()


@job_marker(training.training_job_resume)
def test_resume_reproduces_scores_without_rewriting_loaded_stages(spark, finished):
    result_df, outputs = finished
    result_pdf = result_df.toPandas()
    assert len(result_pdf) == read_splits(outputs).test.count()
    np.testing.assert_allclose(
        result_pdf.rank_resumed, result_pdf.rank_loaded, atol=1e-9
    )
    assert pairwise_auc(result_pdf.rank_loaded, result_pdf.act_bool) >= 0.7
    for name in [
        STACKED_MODEL,
        *(f"{STAGE1_MODELS}/{learner}" for learner in LEARNERS),
    ]:
        assert SavedModel(spark, outputs.path(name)).writes() == 1
    reported_aucs = SavedModel(spark, outputs.path(LATEST_MODEL)).notes()["test_aucs"]
    assert reported_aucs.keys() == {*LEARNERS, "stack"}


@job_marker(training.training_job_resume)
def test_evaluates_loaded_stage1_model_instead_of_copy_embedded_in_stack(
    spark, finished, out
):
    trained_outputs = finished[1]
    splits = read_splits(trained_outputs)
    stage1 = training.load_stage1(spark, trained_outputs.path(STAGE1_MODELS))
    examples_df = prepare_examples(splits.undersampled)
    stage1["random_forest"] = fit_forest(
        examples_df, count_class_sizes(examples_df), Settings(trees=1, tree_depth=0)
    )
    training.save_stage1(spark, stage1, f"{out}/{STAGE1_MODELS}", Settings())
    options = TrainingOptions(
        stage1="load", stage2="load", stack_path=trained_outputs.path(STACKED_MODEL)
    )
    run = training.train_and_test(splits, Outputs(spark, out), options)
    assert run.aucs["random_forest"] == 0.5 and run.auc >= 0.7


@job_marker(serving.production_scoring_job)
def test_scoring_by_model_name_uses_only_the_production_version(
    spark, small_data, finished
):
    scored_df = finished[0]
    outputs = Outputs(spark, finished[1].path("rehearsal"))
    registry_df = outputs.registry.read()
    old_version, new_version = (
        registry_df.where("name = 'shelf_prod'").orderBy("version").tail(2)
    )
    assert min(old_version.stack_auc, new_version.stack_auc) >= 0.7
    for phase, version in [("before", old_version), ("after", new_version)]:
        artifact_paths = training.get_registered_model(
            outputs, version.run_id
        ).path, outputs.path(SNAPSHOTS_TABLE)
        expected_df = scoring.score_job(spark, small_data, None, *artifact_paths)
        assert_rows_equal(
            scored_df.where(col("phase") == phase).select(
                "candidate_id", "raw_score", "version"
            ),
            collect_rows(
                expected_df.select("candidate_id", "raw_score", lit(version.version))
            ),
        )
    expected_sql = f"""SELECT candidate_id, {nan_to_null_sql("own")} AS cutoff FROM (
        SELECT *, IF(report_type = 'C', cancelled_club_thresh, nosales_club_thresh) AS own
        FROM candidate_items LEFT JOIN published_cutoffs USING (club_nbr))"""
    assert_matches_sql(
        scored_df.select("candidate_id", "cutoff").distinct(), expected_sql, small_data
    )
    assert scored_df.where("listed != (raw_score >= cutoff IS TRUE)").isEmpty()

    score_by_name = partial(
        serving.score_with_production, spark, small_data, outputs.root
    )
    with pytest.raises(LookupError, match="no version"):
        score_by_name("unknown")
    outputs.registry.replace(read_input(spark, small_data, "model_versions"))
    with pytest.raises(FileNotFoundError, match="models/registered"):
        score_by_name("shelf_prod")
    assert outputs.table("served_scores").writes() == 2


@job_marker(presplit.presplit_training_job)
def test_trains_on_presplit_data(small_data, finished, tmp_path):
    scored_df, outputs = finished
    check_held_out_auc(scored_df, small_data, COMBINED_ROWS)
    assert_cutoffs_match_scores(outputs, get_published_stores(small_data), tmp_path)


@job_marker(training.combined_job)
def test_combined_job_publishes_log_and_model_cutoffs_in_one_write(
    small_data, finished, tmp_path
):
    published_df, outputs = finished
    log_cutoffs_sql = (
        f"SELECT club_nbr, cancelled_club_thresh FROM ({cutoffs_sql.PUBLISHED_CUTOFFS})"
    )
    assert_matches_sql(
        published_df.drop("nosales_club_thresh"), log_cutoffs_sql, small_data
    )
    assert_cutoffs_match_scores(
        outputs, run_sql(log_cutoffs_sql, small_data)[1], tmp_path
    )
    assert outputs.published_cutoffs.writes() == 1


@job_marker(serving.released_scoring_job)
def test_scoring_uses_model_rates_and_cutoffs_from_same_release(
    spark, small_data, finished
):
    scored_df, outputs = finished
    artifact_paths = outputs.path(LATEST_MODEL), outputs.path(SNAPSHOTS_TABLE)
    batch_scores_df = scoring.score_job(
        spark, small_data, None, *artifact_paths
    ).select("candidate_id", "raw_score")
    cutoffs = {
        store: store_cutoffs
        for store, *store_cutoffs in collect_rows(outputs.published_cutoffs.read())
    }
    candidates_df = read_input(spark, small_data, "candidate_items").join(
        batch_scores_df, "candidate_id"
    )
    expected = [
        (
            row.candidate_id,
            1,
            row.raw_score,
            cutoff,
            cutoff is not None and row.raw_score >= cutoff,
        )
        for row in candidates_df.collect()
        for cutoff in [cutoffs.get(row.club_nbr, [None, None])[row.report_type == "C"]]
    ]
    assert_rows_equal(
        scored_df.select("candidate_id", "release", "raw_score", "cutoff", "listed"),
        expected,
    )
    history_df = serving.release_history(spark, small_data, outputs.root)
    assert {*SERVING_OUTPUTS} < {
        row.output for row in history_df.where("current").collect()
    }


@job_marker(serving.released_scoring_job)
def test_scoring_reads_consistent_release_after_interrupted_deployment(
    spark, small_data, finished, tmp_path
):
    def collect_scores(outputs: Outputs) -> list[tuple]:
        return sorted(
            collect_rows(serving.score_with_release(spark, small_data, outputs.root))
        )

    splits = read_splits(finished[1])
    scratch_outputs = Outputs(spark, str(tmp_path / "bench"))
    options = TrainingOptions(
        settings=Settings(trees=2, logistic_iterations=2, stage1_steps=2)
    )
    splits = replace(splits, rates=stored_rates(splits.test))
    second_run = training.train_and_test(splits, scratch_outputs, options)

    def deploy_with_fault(name: str, fault) -> Outputs:
        outputs = Outputs(
            spark, str(shutil.copytree(finished[1].root, tmp_path / name))
        )
        with fault, suppress(Stopped):
            training.deploy_model(second_run, outputs.published_cutoffs.read(), outputs)
        return outputs

    old_scores = sorted(collect_rows(finished[0]))
    new_scores = collect_scores(deploy_with_fault("whole", suppress()))
    assert (
        old_scores != new_scores
        and collect_scores(
            deploy_with_fault("promised", fail_at_rename(8, str(tmp_path)))
        )
        == old_scores
    )
    for name in SERVING_OUTPUTS:
        outputs = deploy_with_fault(name.replace("/", "-"), fail_before_commit(name))
        assert collect_scores(outputs) == new_scores
    published_rows = collect_rows(outputs.published_cutoffs.read())
    read_raw_csv = partial(
        spark.read.csv, outputs.published_cutoffs.path, PUBLISHED_CUTOFFS, header=True
    )
    assert sorted(collect_rows(read_raw_csv())) != sorted(published_rows)
    serving.release_history(spark, small_data, outputs.root)
    assert_rows_equal(read_raw_csv(), published_rows)


@job_marker(scoring.batch_score_job)
def test_candidate_score_is_independent_of_other_rows_in_batch(
    spark, small_data, finished
):
    scored_df, outputs = finished
    candidates_sql = "SELECT candidate_id, club_nbr FROM candidate_items"
    assert_matches_sql(
        scored_df.select("candidate_id", "club_nbr"), candidates_sql, small_data
    )
    assert_valid_probabilities(scored_df)
    scored_pdf = scored_df.toPandas()
    np.testing.assert_allclose(
        scored_pdf.raw_score, 1 - scored_pdf.p_no_action_taken, atol=1e-6
    )
    predicted_indices = scored_pdf[list(PROBABILITY_COLUMNS)].to_numpy().argmax(axis=1)
    assert list(scored_pdf.predicted) == [
        list(NOTES.values())[index] for index in predicted_indices
    ]

    in_subset = col("candidate_id") % 7 == 0
    candidates_df = read_input(spark, small_data, "candidate_items").where(in_subset)
    artifact_paths = outputs.path(STACKED_MODEL), outputs.path(SNAPSHOTS_TABLE)
    subset_scores_df = scoring.score_candidates(candidates_df, *artifact_paths)
    assert_rows_equal(
        subset_scores_df, collect_rows(scored_df.where(in_subset)), tolerance=0
    )


@job_marker(live_scoring.stream_score_candidates)
def test_streamed_scores_equal_batch_scores_after_restarts(
    spark, small_data, finished, tmp_path
):
    streamed_df, outputs = finished
    artifact_paths = outputs.path(STACKED_MODEL), outputs.path(SNAPSHOTS_TABLE)
    expected = collect_rows(
        scoring.score_job(spark, small_data, None, *artifact_paths).drop("predicted")
    )
    assert_rows_equal(streamed_df, expected)
    assert len(list(Path(outputs.path("checkpoints")).glob("*/commits/[0-9]*"))) > 1
    assert_rows_equal(
        live_scoring.stream_score_candidates(spark, small_data, outputs.root), expected
    )

    candidates = read_input(spark, small_data, "candidate_items").toArrow().to_pylist()
    extended_dir = write_tables(
        tmp_path, candidate_items=[*candidates, {"candidate_id": -1}]
    )
    resumed_df = live_scoring.stream_score_candidates(spark, extended_dir, outputs.root)
    assert resumed_df.count() == len(expected) + 1


@pytest.mark.parametrize(
    "name",
    [
        pytest.param("random_forest", marks=job_marker(experiments.random_forest)),
        pytest.param(
            "logistic_regression", marks=job_marker(experiments.logistic_regression)
        ),
        pytest.param("stage1_network", marks=job_marker(experiments.stage1_network)),
    ],
)
def test_each_base_learner_meets_min_auc(spark, small_data, finished, name):
    scored_df, outputs = finished
    check_held_out_auc(scored_df, small_data)
    assert "settings" in SavedModel(spark, outputs.path(f"experiments/{name}")).notes()


@job_marker(experiments.stage2_network)
def test_best_training_round_is_selected_and_beats_class_prior_baseline(
    spark, small_data, finished
):
    result_df, outputs = finished
    history_pdf = result_df.toPandas().sort_values("round")
    train_count = count_labelled_rows(small_data, "split = 'train'")
    assert list(history_pdf["round"]) == [1, 2, 3, 4, 5]
    assert set(history_pdf.fit_rows) == {train_count * 4 // 5}
    assert set(history_pdf.fit_rows + history_pdf.validation_rows) == {train_count}
    assert list(history_pdf.index[history_pdf.chosen]) == [
        history_pdf.validation_loss.idxmin()
    ]

    sql = (
        f"SELECT count(*) FROM ({SPLIT_ROWS_SQL}) WHERE {IS_CLASS} GROUP BY event_note"
    )
    class_counts = np.array(run_sql(sql, small_data)[1])
    priors = class_counts / class_counts.sum()
    assert history_pdf.validation_loss.min() < -(priors * np.log(priors)).sum()
    saved_model = SavedModel(spark, outputs.path("experiments/stage2_network"))
    assert saved_model.load(PipelineModel).stages[-1].getLayers() == [40, 30, 5]


@job_marker(experiments.stage1_model_comparison)
def test_reported_aucs_match_saved_scores(finished):
    result_df, outputs = finished
    scored_pdf = outputs.table("experiments/scored_test").read().toPandas()
    rank_scores = {name: scored_pdf[f"{name}_rank"] for name in LEARNERS} | {
        "stack": scored_pdf["rank"]
    }
    aucs = {
        name: pairwise_auc(scores, scored_pdf.act_bool)
        for name, scores in rank_scores.items()
    }
    assert_rows_equal(
        result_df,
        [
            (name, len(scored_pdf), scored_pdf.act_bool.sum(), auc)
            for name, auc in aucs.items()
        ],
    )
    assert aucs.pop("gaussian_nb") >= 0.6 and min(aucs.values()) >= 0.7


@job_marker(branches.feature_branch_comparison)
def test_reports_objective_and_auc_per_feature_branch(spark, small_data, finished):
    result_df = finished[0]
    outputs = Outputs(spark, finished[1].path("experiments"))
    metrics = {row.branch: row for row in result_df.collect()}
    splits = read_splits(outputs)
    train_df = splits.undersampled.where(col("event_note").isin(*NOTES.values()))
    categorical_columns = [
        "sales_floor_location",
        weekday("run_date"),
        "club_nbr",
        "cat",
        "state",
    ]
    one_hot_width = sum(
        splits.train.agg(*map(count_distinct, categorical_columns)).first()
    )
    assert [row.width for row in metrics.values()] == [
        40,
        one_hot_width,
        40 + one_hot_width,
    ]
    assert metrics["all"].objective <= min(
        metrics["numeric"].objective, metrics["categorical"].objective
    )
    assert min(metrics["numeric"].auc, metrics["all"].auc) >= 0.7

    for branch, row in metrics.items():
        scored_pdf = outputs.table(f"branches/{branch}/scored_test").read().toPandas()
        rank_score = scored_pdf.p_add_to_picklist + scored_pdf.p_update_ohq
        auc = pairwise_auc(rank_score, scored_pdf.event_note.isin([PICKLIST, ON_HANDS]))
        model = SavedModel(spark, outputs.path(f"branches/{branch}/model")).load(
            PipelineModel
        )
        train_scores = with_class_probabilities(
            model.transform(train_df), "logistic_regression"
        )
        train_scores = train_scores.select(
            "event_note", *PROBABILITY_COLUMNS
        ).toPandas()
        true_class_probs = [
            train_scores[train_scores.event_note == note][f"p_{slug}"]
            for slug, note in NOTES.items()
        ]
        loss = max(map(len, true_class_probs)) * sum(
            -np.log(probs).mean() for probs in true_class_probs
        )
        objective = loss + (model.stages[-1].coefficientMatrix.toArray() ** 2).sum() / 2
        assert row[2:] == pytest.approx(
            (len(train_scores), splits.test.count(), objective, auc)
        )


def test_only_branches_with_one_hot_features_learn_location_signal(spark, tmp_path):
    tables = generate_learnable_tables()
    for row in tables["training_rows"]:
        is_positive = row["sales_floor_location"] in ("FRONT", "é-1")
        row["event_note"] = PICKLIST if is_positive else NO_ACTION
    tables["training_rows"][0]["unit_retail"] = np.inf
    data_dir = write_tables(tmp_path, **tables)
    settings = Settings(logistic_iterations=20)
    comparison_df = branches.feature_branch_comparison(
        spark, data_dir, settings=settings
    )
    aucs = dict(comparison_df.select("branch", "auc").collect())
    assert aucs["numeric"] < 0.6 and min(aucs["categorical"], aucs["all"]) > 0.99


@job_marker(curves.deep_learning_curves)
def test_learning_curves_cover_every_epoch_and_match_saved_networks(
    spark, small_data, finished
):
    curves_pdf = finished[0].toPandas()
    outputs = Outputs(spark, finished[1].path("experiments"))
    stage1_pdf, stage2_pdf = (
        curves_pdf[curves_pdf.stage == stage].sort_values("epoch") for stage in (1, 2)
    )
    splits = read_splits(outputs)
    train_count = count_labelled_rows(small_data, "split = 'train'")
    assert [*stage1_pdf.epoch, *stage2_pdf.epoch] == [*range(1, 26), *range(1, 6)]
    assert (*set(stage1_pdf.n_parameters), *set(stage2_pdf.n_parameters)) == (
        10_904,
        16_615,
    )
    assert set(stage1_pdf.fit_rows) == {prepare_examples(splits.undersampled).count()}
    assert (
        set(stage2_pdf.fit_rows) == {train_count * 4 // 5}
        and stage1_pdf.validation_loss.isna().all()
    )
    assert list(curves_pdf.index[curves_pdf.kept]) == [
        stage1_pdf.index[-1],
        stage2_pdf.validation_loss.idxmin(),
    ]

    for stage, curve in enumerate([stage1_pdf, stage2_pdf], start=1):
        assert curve.fit_loss.iloc[-1] < curve.fit_loss.iloc[0]
        scored_df = outputs.table(f"deep/stage{stage}/scored_test").read()
        assert check_held_out_auc(scored_df, small_data) == pytest.approx(
            curve.test_auc[curve.kept].item()
        )
    network = SavedModel(spark, outputs.path("deep/stage1/network")).load(
        DeepNetworkModel
    )
    predictions_df = network.transform(with_features(splits.test))
    rescored_df = with_class_probabilities(predictions_df, "stage1_network")
    saved_df = outputs.table("deep/stage1/scored_test").read()
    assert_rows_equal(rescored_df.select(*saved_df.columns), collect_rows(saved_df))


@job_marker(partial(live_scoring.stream_score_candidates, settings=Settings(deep=True)))
def test_deep_stacked_model_is_saved_and_scores_stream(spark, small_data, finished):
    streamed_df, outputs = finished
    stacked_model = SavedModel(spark, outputs.path(STACKED_MODEL)).load(StackedModel)
    assert stacked_model.stage2.stages[0].getOrDefault("sizes") == [
        40,
        100,
        70,
        50,
        30,
        10,
        5,
    ]
    check_held_out_auc(stacked_model.transform(read_splits(outputs).test), small_data)
    assert (
        streamed_df.count() == read_input(spark, small_data, "candidate_items").count()
    )
    assert_valid_probabilities(streamed_df)


@job_marker(experiments.feature_importances)
def test_feature_importances_cover_all_inputs_and_sum_to_one(finished):
    importances_pdf = finished[0].toPandas()
    assert (len(importances_pdf), importances_pdf.in_stage2.sum()) == (40, 20)
    assert (
        importances_pdf.importance.min() >= 0
        and importances_pdf.importance.sum() == pytest.approx(1)
    )


def test_synthetic_signal_feature_has_highest_importance(spark, tmp_path):
    importances_df = experiments.feature_importances(
        spark, write_tables(tmp_path, **generate_learnable_tables())
    )
    assert max(importances_df.collect(), key=lambda row: row.importance)[1] == "oh_qty"


def test_grid_search_selects_regularization_that_meets_min_auc(spark, small_data):
    grid_pdf = experiments.cv_grid_search(spark, small_data).toPandas().sort_values("c")
    assert list(grid_pdf.c) == [0.01, 0.1, 1, 10]
    assert set(grid_pdf.n_rows) == {count_labelled_rows(small_data, "split = 'train'")}
    assert (grid_pdf.min_auc <= grid_pdf.mean_auc).all() and (
        grid_pdf.mean_auc <= grid_pdf.max_auc
    ).all()
    assert (
        list(grid_pdf.index[grid_pdf.best]) == [grid_pdf.mean_auc.idxmax()]
        and grid_pdf.mean_auc.max() >= 0.7
    )


def test_loading_missing_model_fails_before_publishing(spark, tiny_data, out):
    with pytest.raises(FileNotFoundError, match="models/stage1"):
        training.combined_job(
            spark, tiny_data, out, options=TrainingOptions(stage1="load")
        )
    assert not any(Path(out, name).exists() for name in SERVING_OUTPUTS)


def test_duplicate_join_key_fails_combined_job_before_training(spark, tmp_path, out):
    duplicates = [
        make_scored_item(6, 0.5),
        make_scored_item(6, 0.5, run_date=date(2024, 4, 2)),
    ]
    data_dir = write_tables(
        tmp_path, **generate_learnable_tables() | {"scored_items": duplicates}
    )
    with pytest.raises(Exception, match="match key repeats"):
        training.combined_job(spark, data_dir, out)
    assert not any(Path(out, name).exists() for name in (*SERVING_OUTPUTS, "models"))


def test_weekly_replay_uses_point_in_time_data_and_resumes_after_failure(
    spark, small_data, out
):
    friday = date(2024, 4, 12)
    outputs = Outputs(spark, out)
    sunday = friday + timedelta(days=2)
    replay = partial(weekly.weekly_cycle_replay, spark, small_data, out, friday, friday)
    with fail_before_commit("weekly_journal", after=1), pytest.raises(Stopped):
        replay()
    cutoff_step, training_step = sorted(replay().collect())

    assert (cutoff_step.step_date, cutoff_step.step, cutoff_step.decision) == (
        friday,
        "cutoffs",
        None,
    )
    assert outputs.table("clean_log").writes() == 1
    assert (training_step.step_date, training_step.step) == (sunday, "training")
    assert (
        training_step.stack_auc >= 0.7
        and training_step.published_stores == cutoff_step.published_stores
    )
    is_promoted = training_step.serving_version == training_step.registered_version
    assert training_step.decision == ("promoted" if is_promoted else "accepted")

    initial_registry_df = read_input(spark, small_data, "model_versions")
    added_df = (
        outputs.registry.read()
        .exceptAll(initial_registry_df)
        .select("version", "stack_auc")
    )
    assert_rows_equal(
        added_df,
        [(training_step.registered_version, training_step.stack_auc)],
        tolerance=1e-3,
    )
    (latest_event_date,) = read_splits(outputs).test.agg(F.max("central_dt")).first()
    assert friday <= latest_event_date <= sunday

    with pytest.raises(ValueError, match="would undo"):
        weekly.weekly_cycle_replay(
            spark, small_data, out, friday - timedelta(weeks=1), friday
        )

    # Use zero network training steps next week so the stacked model misses the minimum AUC.
    underfit_settings = Settings(
        trees=1, logistic_iterations=1, stage1_steps=0, stage2_steps_per_round=0
    )
    options = TrainingOptions(settings=underfit_settings)
    journal_df = weekly.weekly_cycle_replay(
        spark, small_data, out, friday, date(2024, 4, 19), options
    )
    *previous_steps, next_cutoff_step, next_training_step = sorted(journal_df.collect())
    assert (
        previous_steps == [cutoff_step, training_step]
        and next_training_step.stack_auc < 0.7
    )
    assert (next_training_step.decision, next_training_step.registered_version) == (
        "rejected",
        None,
    )
    assert (
        next_cutoff_step.serving_version
        == next_training_step.serving_version
        == training_step.serving_version
    )
