"""Tests that the CLI dispatches to each job with the correct arguments."""

import inspect
from datetime import date
from unittest.mock import create_autospec

import pytest

from stillshelf import cli
from stillshelf.ml.learners import Settings
from stillshelf.plans import training
from stillshelf.plans.cutoffs_sql import PUBLISHED_CUTOFFS
from stillshelf.plans.matching_sql import JOB_DATE
from stillshelf.sources.outputs import Outputs
from tests.compare import assert_matches_sql, assert_rows_equal


def test_cutoff_job_uses_date_option(spark, tiny_data, out):
    cli.main(["cutoffs", "--data", tiny_data, "--output", out, "--date", "2024-04-12"])
    expected_sql = PUBLISHED_CUTOFFS.replace(JOB_DATE, "DATE '2024-04-12'")
    assert_matches_sql(
        Outputs(spark, out).published_cutoffs.read(), expected_sql, tiny_data
    )


def test_run_command_writes_named_report(spark, tiny_data, out):
    cli.main(
        [
            "run",
            "top_scored_items",
            "--count",
            "7",
            "--data",
            tiny_data,
            "--output",
            out,
        ]
    )
    assert Outputs(spark, out).table("reports/top_scored_items").read().count() == 7


def test_audit_reads_latest_published_cutoffs(spark, table, tiny_data, out):
    outputs = Outputs(spark, out)
    cutoffs_table = outputs.published_cutoffs
    cutoffs_table.replace(table(cutoffs_table.schema, [(1, 0.5, None), (2, 0.9, None)]))
    cli.main(["run", "threshold_band_audit", "--data", tiny_data, "--output", out])
    assert_rows_equal(
        outputs.table("reports/threshold_band_audit").read(), [(2, 0.9, True, 1)]
    )


@pytest.mark.parametrize(
    "command, complaint",
    [("store_auc", "needs --date"), ("roc_auc --text x", "does not take text")],
)
def test_report_rejects_missing_or_unsupported_options(spark, out, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", *command.split(), "--data", "in", "--output", out])


def test_training_flags_map_to_training_options(spark, monkeypatch):
    mock_job = create_autospec(training.combined_job)
    mock_job.__doc__ = "Stands in for the job."
    monkeypatch.setattr(training, "combined_job", mock_job)
    cli.main(
        "combined --data in --output out --date 2024-05-03 --stage1 load --deep".split()
    )
    options = training.TrainingOptions(stage1="load", settings=Settings(deep=True))
    mock_job.assert_called_once_with(spark, "in", "out", date(2024, 5, 3), options)


@pytest.mark.parametrize(
    "command",
    [
        "backfill --first 2024-04-05 --last 2024-05-03 --redo",
        "train --run-id r1",
        "train-delivered --run-id r1",
        "train-presplit --tables a b",
        "score --model m --snapshots s --table t",
        "serve-latest --table t",
        "releases",
        "keep-release",
        "roll-back 3",
        "rates --delivery 7 --table t",
        "publish-reports retail",
        "screen blocked",
        "promote --date 2024-05-03",
        "catch-up --first 2024-04-05 --last 2024-05-03",
        "lookup --store 7",
        "stream scores --interval 5s --date 2024-05-03 --model m --snapshots s",
    ],
)
def test_command_options_match_job_signature(command):
    parsed_args = vars(
        cli.build_parser().parse_args(f"{command} --data in --output out".split())
    )
    inspect.signature(parsed_args.pop("job")).bind(None, **parsed_args)
