"""Feature ablation: test whether the categorical features, unused by the stack, improve a model."""

from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stillshelf.concurrency import run_concurrently
from stillshelf.ml import inputs
from stillshelf.ml.learners import (
    Settings,
    count_class_sizes,
    fit_logistic,
    logistic_objective,
)
from stillshelf.ml.sparse import SparseAssembler
from stillshelf.ml.store import SavedModel
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.encoding import LOG_FEATURES, design_matrix
from stillshelf.plans.evaluation import auc_per_run
from stillshelf.plans.experiments import (
    prepare_experiment_splits,
    get_experiment_outputs,
)
from stillshelf.plans.features import ROW_KEY
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

_COMPARISON_SCHEMA = "branch string, width int, fit_rows bigint, test_rows bigint, objective double, auc double"


def feature_branch_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a logistic regression on the numeric features, the one-hot features, and both.

    All three train on the same undersampled rows, using an encoder that is fitted on the train
    split and keeps every category. Each model is saved with the encoder in ``experiments/branches``
    and reloaded to score the test split. Returns each model's final ``objective`` and test ``auc``.
    """
    outputs = get_experiment_outputs(spark, output_dir)
    splits = prepare_experiment_splits(data_dir, outputs)
    encoder = design_matrix().fit(splits.train)
    n_numeric = len(LOG_FEATURES)
    width = encoder.stages[-1].getOrDefault("width")
    encoded_df = encoder.transform(inputs.with_label(splits.undersampled))
    encoded_df = materialize(encoded_df.select("label", *LOG_FEATURES, "hot_positions"))
    class_sizes = count_class_sizes(encoded_df)

    def evaluate_branch(branch: str, start: int, end: int) -> tuple:
        # Spark cannot fit on zero-width vectors, so a branch with no categories is padded to width 1.
        assembler = SparseAssembler(
            inputCols=LOG_FEATURES, start=start, end=max(end, start + 1)
        )
        examples = materialize(
            assembler.transform(encoded_df).select("label", "features")
        )
        regression = fit_logistic(examples, class_sizes, settings)
        saved_model = SavedModel(spark, outputs.path(f"branches/{branch}/model"))
        model = PipelineModel([*encoder.stages, assembler, regression])
        saved_model.replace(model, settings=asdict(settings))

        predictions = saved_model.load(PipelineModel).transform(splits.test)
        scored_df = inputs.with_class_probabilities(
            predictions, "logistic_regression"
        ).select(
            lit(branch).alias("branch"), *ROW_KEY, "event_note", *PROBABILITY_COLUMNS
        )
        scored_df = outputs.table(f"branches/{branch}/scored_test").replace(scored_df)
        metrics = auc_per_run(scored_df, ["branch"]).first()
        test_rows, auc = (
            (metrics.positives + metrics.negatives, metrics.auc)
            if metrics
            else (0, None)
        )
        objective = logistic_objective(regression, examples, class_sizes, settings)
        return branch, end - start, sum(class_sizes.values()), test_rows, objective, auc

    branches = [
        ("numeric", 0, n_numeric),
        ("categorical", n_numeric, width),
        ("all", 0, width),
    ]
    results = run_concurrently(
        spark, *(partial(evaluate_branch, *args) for args in branches)
    )
    return create_small_df(spark, results, _COMPARISON_SCHEMA)
