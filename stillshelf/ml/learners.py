"""The four stage-1 learners. Each fits a model that adds its own probability vector column."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from stillshelf.functions.draws import DEFAULT_SEED
from stillshelf.ml.deep import DeepNetworkModel, DeepSettings, train_deep_network
from stillshelf.ml.forest import train_random_forest
from stillshelf.ml.inputs import STAGE1_FEATURES, log_loss, probability_column
from stillshelf.ml.naive_bayes import GaussianNaiveBayes, GaussianNaiveBayesModel
from stillshelf.ml.perceptron import train_perceptron
from stillshelf.outcomes import CLASSES

ClassSizes = Mapping[float, int]

# The block-wise histogram trainer only pays off on large datasets, and it allocates memory for
# every possible node of a level, which limits the depth.
_FEW_ROWS, _DEEPEST_IN_BLOCKS = 200_000, 8


@dataclass(frozen=True)
class Settings:
    """Model size and training hyperparameters, recorded with every saved model.

    Spark's networks use sigmoid activations and take one full pass per L-BFGS step. They train best
    when shallow and on centred inputs, with early stopping in place of dropout. If ``deep`` is set,
    both stages use deep ReLU networks trained on mini-batches instead.
    """

    trees: int = 50
    tree_depth: int = 7
    logistic_c: float = 1.0
    logistic_iterations: int = 1000
    stage1_hidden: tuple[int, ...] = (50,)
    stage1_steps: int = 25
    stage2_hidden: tuple[int, ...] = (30,)
    stage2_rounds: int = 5
    stage2_steps_per_round: int = 5
    deep: bool = False
    deep_stage1: DeepSettings = DeepSettings(hidden=(100, 50, 25, 12, 9), epochs=25)
    deep_stage2: DeepSettings = DeepSettings(hidden=(100, 70, 50, 30, 10), epochs=5)
    seed: int = DEFAULT_SEED


def count_class_sizes(examples: DataFrame) -> ClassSizes:
    """Count the examples per label (five at most). Raise ``ValueError`` if there are none."""
    sizes = dict(examples.groupBy("label").count().collect())
    if not sizes:
        raise ValueError("no training row has one of the five classes as its note")
    return sizes


def _class_weights(sizes: ClassSizes) -> list[float]:
    return [max(sizes.values()) / sizes.get(label, 1) for label in range(len(CLASSES))]


def _with_class_weights(examples: DataFrame, sizes: ClassSizes) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight as the largest."""
    weights = lit(_class_weights(sizes))
    return examples.withColumn("weight", get(weights, col("label").cast("int")))


def _probability_output_params(model_name: str) -> dict[str, str]:
    return {
        "probabilityCol": probability_column(model_name),
        "rawPredictionCol": "",
        "predictionCol": "",
    }


def build_network_stages(
    name: str, input_col: str, width: int, hidden: Sequence[int], steps: int, seed: int
) -> tuple[StandardScaler, MultilayerPerceptronClassifier]:
    """Build a scaler for the vector column ``input_col`` and a five-class MLP on its output."""
    if not hidden:
        raise ValueError("a network needs at least one hidden layer")
    scaler = StandardScaler(
        inputCol=input_col, outputCol=f"{name}_scaled", withMean=True
    )
    network = MultilayerPerceptronClassifier(
        featuresCol=scaler.getOutputCol(),
        layers=[width, *hidden, len(CLASSES)],
        maxIter=steps,
        seed=seed,
        **_probability_output_params(name),
    )
    return scaler, network


def fit_forest(
    examples: DataFrame, sizes: ClassSizes, settings: Settings
) -> Transformer:
    """Fit a class-weighted random forest on bootstrap samples."""
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.tree_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=settings.seed,
        **_probability_output_params("random_forest"),
    )
    row_count = sum(sizes.values())
    if row_count > _FEW_ROWS and 0 < settings.tree_depth <= _DEEPEST_IN_BLOCKS:
        return train_random_forest(examples, row_count, _class_weights(sizes), forest)
    return forest.fit(_with_class_weights(examples, sizes))


def fit_logistic(
    examples: DataFrame, sizes: ClassSizes, settings: Settings
) -> Transformer:
    """Fit a class-weighted multinomial logistic regression with L2 regularisation.

    The objective is the summed log loss plus the sum of squared coefficients divided by 2C.
    """
    # Spark penalises the mean loss, not the sum, so the penalty is divided by the total weight.
    total_weight = max(sizes.values()) * len(sizes)
    regression = LogisticRegression(
        family="multinomial",
        regParam=1 / (settings.logistic_c * total_weight),
        standardization=False,
        maxIter=settings.logistic_iterations,
        weightCol="weight",
        **_probability_output_params("logistic_regression"),
    )
    return regression.fit(_with_class_weights(examples, sizes))


def logistic_objective(
    model: LogisticRegressionModel,
    examples: DataFrame,
    sizes: ClassSizes,
    settings: Settings,
) -> float:
    """Evaluate the objective that ``fit_logistic`` minimises for a fitted model."""
    loss = col("weight") * log_loss(model.getProbabilityCol())
    (total_loss,) = (
        model.transform(_with_class_weights(examples, sizes)).agg(F.sum(loss)).first()
    )
    return total_loss + float((model.coefficientMatrix.values**2).sum()) / (
        2 * settings.logistic_c
    )


def fit_deep_stage1_epochs(
    examples: DataFrame, settings: Settings
) -> list[DeepNetworkModel]:
    """Train the deep stage-1 network and return a snapshot of the model after each epoch."""
    output_col = probability_column("stage1_network")
    return train_deep_network(
        examples, "features", output_col, settings.deep_stage1, settings.seed
    )


def fit_network(
    examples: DataFrame, sizes: ClassSizes, settings: Settings
) -> Transformer:
    """Fit a feed-forward network that minimises unweighted cross-entropy."""
    if settings.deep:
        return PipelineModel(fit_deep_stage1_epochs(examples, settings)[-1:])
    stages = build_network_stages(
        "stage1_network",
        "features",
        len(STAGE1_FEATURES),
        settings.stage1_hidden,
        settings.stage1_steps,
        settings.seed,
    )
    return train_perceptron(examples, sum(sizes.values()), *stages)[0]


def fit_naive_bayes(
    examples: DataFrame, sizes: ClassSizes, settings: Settings
) -> Transformer:
    """Fit an unweighted Gaussian naive Bayes model."""
    return GaussianNaiveBayes(probabilityCol=probability_column("gaussian_nb")).fit(
        examples
    )


@dataclass(frozen=True)
class Learner:
    """A stage-1 model's fit function and the class used to load the saved model."""

    fit: Callable[[DataFrame, ClassSizes, Settings], Transformer]
    model_type: type


LEARNERS = {
    "random_forest": Learner(fit_forest, RandomForestClassificationModel),
    "logistic_regression": Learner(fit_logistic, LogisticRegressionModel),
    "stage1_network": Learner(fit_network, PipelineModel),
    "gaussian_nb": Learner(fit_naive_bayes, GaussianNaiveBayesModel),
}
