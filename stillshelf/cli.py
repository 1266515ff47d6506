"""Command-line interface: one subcommand per scheduled job, plus ``run`` for other jobs and reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stillshelf.ml.learners import Settings
from stillshelf.plans import (
    audits,
    branches,
    curves,
    cutoffs,
    deliveries,
    drift,
    encoding,
    estimates,
    evaluation,
    exchange,
    experiments,
    features,
    incremental,
    matching,
    monitoring,
    presplit,
    promotion,
    publishing,
    rollback,
    scoring,
    screening,
    search,
    serving,
    splits,
    training,
    warehouse,
    weekly,
)
from stillshelf.session import build_session
from stillshelf.sources.outputs import Outputs
from stillshelf.streaming.follow import STREAMS, run_stream

_JOB_MODULES = (
    audits,
    branches,
    curves,
    cutoffs,
    deliveries,
    drift,
    encoding,
    estimates,
    evaluation,
    exchange,
    experiments,
    features,
    incremental,
    matching,
    monitoring,
    presplit,
    promotion,
    publishing,
    scoring,
    screening,
    search,
    serving,
    splits,
    training,
    warehouse,
)


def get_runnable_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs and reports that need only the input tables and at most one date, by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters
            required = [p.name for p in parameters.values() if p.default is p.empty]
            takes_date_range = "first" in parameters
            if (
                required == ["spark", "data_dir"]
                and not takes_date_range
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def run_job(
    spark: SparkSession, data_dir: str, output_dir: str, name: str, **given: Any
) -> DataFrame:
    """Run a job or report by name. Report output is written to ``reports/<name>``."""
    job = get_runnable_jobs()[name]
    job_params = inspect.signature(job).parameters
    if unknown_args := given.keys() - job_params.keys():
        raise SystemExit(f"{name} does not take {', '.join(sorted(unknown_args))}")
    for parameter, flag in (("as_of", "--date"), ("day", "--day")):
        if parameter in job_params and parameter not in given:
            raise SystemExit(f"{name} needs {flag}")
    if "output_dir" in job_params:
        return job(spark, data_dir, output_dir, **given)
    if "results_dir" in job_params:
        given["results_dir"] = output_dir
    report_table = Outputs(spark, output_dir).table(f"reports/{name}")
    return report_table.replace(job(spark, data_dir, **given))


def _add_date_argument(command: argparse.ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--date",
        dest="as_of",
        type=date.fromisoformat,
        required=required,
        help="the job's date",
    )


def _add_week_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--first", type=date.fromisoformat, required=True, help="the first Friday"
    )
    command.add_argument(
        "--last", type=date.fromisoformat, required=True, help="the last Friday"
    )


def _add_training_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--mode", choices=("test", "prod"), help="prod also fits the test weeks"
    )
    command.add_argument("--stage1", choices=("train", "load"))
    command.add_argument("--stage2", choices=("train", "load"))
    command.add_argument(
        "--stage1-path", help="where the stage-1 models are saved or loaded"
    )
    command.add_argument(
        "--stack-path", help="where the stacked model is saved or loaded"
    )
    deep_kwargs = {
        "dest": "settings",
        "action": "store_const",
        "const": Settings(deep=True),
    }
    command.add_argument(
        "--deep", **deep_kwargs, help="use the deep networks in both stages"
    )


def _add_training_table_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--training-table", help="the table to learn from, if not training_rows"
    )


def _add_registration_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--model-name", help="the name to register the model under")
    command.add_argument(
        "--run-id", help="give a restart the same id, to register only once"
    )


def _add_saved_model_options(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument(
        "--model", dest="model_path", required=required, help="a saved stack"
    )
    command.add_argument(
        "--snapshots", dest="snapshot_path", required=required, help="its rates"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds ``job`` and the keyword arguments supplied for it."""
    parser = argparse.ArgumentParser(prog="stillshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="input folder, or catalog:<database>",
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, help="output folder"
        )
        command.set_defaults(job=job)
        return command

    _add_date_argument(add_command("cutoffs", cutoffs.cutoff_job))

    command = add_command("backfill", cutoffs.cutoff_backfill_job)
    _add_week_arguments(command)
    command.add_argument(
        "--redo", action="store_true", help="also repeat finished weeks"
    )

    command = add_command("train", training.training_job)
    _add_training_options(command)
    _add_training_table_argument(command)
    _add_registration_options(command)

    command = add_command("train-delivered", incremental.train_on_deliveries)
    _add_training_options(command)
    _add_registration_options(command)

    command = add_command("train-presplit", presplit.presplit_training_job)
    _add_training_options(command)
    command.add_argument("--tables", nargs=2, metavar=("TRAIN", "TEST"))

    command = add_command("combined", training.combined_job)
    _add_date_argument(command)
    _add_training_options(command)
    _add_training_table_argument(command)

    command = add_command("score", scoring.score_job)
    _add_saved_model_options(command, required=True)
    command.add_argument("--table", help="the table to score, if not candidate_items")

    command = add_command("serve", serving.score_with_production)
    command.add_argument("name", help="the model's name in the registry")
    command.add_argument("--table", help="the table to score, if not candidate_items")

    command = add_command("serve-latest", serving.score_with_release)
    command.add_argument("--table", help="the table to score, if not candidate_items")

    add_command("releases", serving.release_history)
    add_command("keep-release", rollback.archive_release)

    command = add_command("roll-back", rollback.roll_back)
    command.add_argument("number", type=int, help="a release that has been kept")

    command = add_command("rates", incremental.update_rates)
    command.add_argument(
        "--delivery", dest="number", type=int, required=True, help="its number"
    )
    command.add_argument("--table", help="the delivered table, if not training_rows")

    command = add_command("publish-reports", warehouse.publish_serving_reports)
    command.add_argument(
        "namespace", help="the warehouse database of the report tables"
    )

    command = add_command("screen", screening.screen_with_table)
    command.add_argument("keywords", help="an input table with a keyword column")

    _add_date_argument(add_command("promote", promotion.promotion_job))
    _add_week_arguments(add_command("catch-up", weekly.weekly_cycle_replay))

    command = add_command("lookup", publishing.store_cutoffs)
    command.add_argument("--store", dest="club_nbr", type=int, required=True)

    command = add_command("stream", run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    _add_date_argument(command, required=False)
    _add_saved_model_options(command, required=False)

    command = add_command("run", run_job)
    command.add_argument(
        "name", choices=get_runnable_jobs(), metavar="name", help="%(choices)s"
    )
    _add_date_argument(command, required=False)
    command.add_argument(
        "--day", type=date.fromisoformat, help="for threshold_reconcile"
    )
    command.add_argument("--text", help="for description_search")
    command.add_argument("--words", help="for keyword_exclusion")
    command.add_argument("--count", type=int, help="for top_scored_items")
    command.add_argument("--namespace", help="for warehouse_report_job")
    command.add_argument("--seed", type=int, help="for shuffle_rows and kfold_assign")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    option_names = [
        field.name for field in fields(training.TrainingOptions) if field.name in args
    ]
    if option_names:
        args["options"] = training.TrainingOptions(
            **{f: args.pop(f) for f in option_names}
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stillshelf").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **args)
    if result is not None:
        result.show()
