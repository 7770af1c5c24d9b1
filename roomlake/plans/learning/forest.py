"""The random forest that predicts whether a listing closes."""

from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.values import is_finite
from roomlake.operators import sampling
from roomlake.plans.learning.features import FIXED_ENCODING, NUMERIC_FEATURES, Encoding
from roomlake.session import materialize
from roomlake.vocabulary import CLOSED, UNCLOSED

SEED = 42
TEST_PERCENT = 20
NUM_TREES = 100
MAX_DEPTH = 8
MIN_LEAF_SIZE = 5
CLASSES = (CLOSED, UNCLOSED)

# Lower than any valid feature value, so a single split can isolate missing values.
_MISSING_SENTINEL = -1.0


def undersample_majority(training: DataFrame) -> DataFrame:
    """Undersample to equal numbers of closed and unclosed rows, keeping the random draw column."""
    return sampling.undersample(
        sampling.with_random_draws(training, SEED), "status", CLASSES
    )


def with_features(rows: DataFrame, encoding: Encoding = FIXED_ENCODING) -> DataFrame:
    """Replace the input columns with a ``features`` vector: numeric first, then one-hot."""
    input_columns = [*NUMERIC_FEATURES, *encoding.columns]
    numeric_columns = {name: F.col(name).cast("double") for name in NUMERIC_FEATURES}
    imputed_columns = {
        name: F.when(is_finite(col), col).otherwise(_MISSING_SENTINEL)
        for name, col in numeric_columns.items()
    }
    assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
    return assembler.transform(encoding.encode(rows).withColumns(imputed_columns)).drop(
        *input_columns
    )


def build_training_set(
    sampled_df: DataFrame,
    encoding: Encoding = FIXED_ENCODING,
    partitions: int | None = None,
) -> DataFrame:
    """Materialize features and status, partitioned deterministically for reproducible training."""
    partitions = partitions or sampling.choose_training_partitions(sampled_df.count())
    features_df = with_features(
        sampling.repartition_deterministically(sampled_df, partitions), encoding
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    return materialize(features_df.select("features", "status")).withMetadata(
        "status", label_metadata
    )


def fit(
    rows: DataFrame,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    smallest_leaf: int = MIN_LEAF_SIZE,
) -> RandomForestClassificationModel:
    """Fit a random forest on the output of ``build_training_set``."""
    classifier = RandomForestClassifier(
        labelCol="status",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=smallest_leaf,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        # Cache each row's node IDs to avoid traversing the trees from the root at every level.
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
    return classifier.fit(rows)


def predict(
    model: RandomForestClassificationModel, features_df: DataFrame
) -> DataFrame:
    """Replace ``features`` with ``close_probability`` and the ``predicted`` status."""
    close_probability = vector_to_array(F.col("probability"))[CLOSED]
    return model.transform(features_df).select(
        *[name for name in features_df.columns if name != "features"],
        close_probability.alias("close_probability"),
        F.when(close_probability >= 0.5, CLOSED)
        .otherwise(UNCLOSED)
        .cast("smallint")
        .alias("predicted"),
    )


@dataclass(frozen=True)
class Confusion:
    """A confusion matrix of row counts keyed by (actual, predicted) status."""

    counts: dict[tuple[int, int], int]

    @classmethod
    def of(
        cls, model: RandomForestClassificationModel, features_df: DataFrame
    ) -> "Confusion":
        cells = list(product(CLASSES, CLASSES))
        observed_counts = (
            predict(model, features_df)
            .groupBy("status", "predicted")
            .count()
            .take(len(cells))
        )
        return cls(
            dict.fromkeys(cells, 0)
            | {(actual, predicted): n for actual, predicted, n in observed_counts}
        )

    @property
    def rows(self) -> int:
        return sum(self.counts.values())

    @property
    def correct_rows(self) -> int:
        return sum(self.counts[status, status] for status in CLASSES)

    @property
    def accuracy(self) -> float:
        return self.correct_rows / self.rows


@dataclass(frozen=True)
class TrainedForest:
    """A fitted forest and its evaluation results on the held-out test set."""

    model: RandomForestClassificationModel
    encoding: Encoding
    train_rows: int
    test: Confusion


def train_and_test(
    training: DataFrame,
    encoding: Encoding = FIXED_ENCODING,
    fit_partitions: int | None = None,
    **hyperparams: int,
) -> TrainedForest:
    """Balance and split the data, ``fit`` with ``hyperparams``, and evaluate on the test set."""
    randomized_df = sampling.with_random_draws(training, SEED)
    class_counts = sampling.count_rows_per_class(randomized_df, "status", CLASSES)
    balanced_count = len(CLASSES) * min(class_counts)
    train_count = balanced_count - sampling.ceil_percent(balanced_count, TEST_PERCENT)
    balanced_df = sampling.undersample(randomized_df, "status", CLASSES, class_counts)
    balanced_df = sampling.split_rows(balanced_df, TEST_PERCENT, balanced_count)

    partitions = fit_partitions or sampling.choose_training_partitions(train_count)
    model = fit(
        build_training_set(balanced_df.filter("split = 'train'"), encoding, partitions),
        **hyperparams,
    )
    confusion = Confusion.of(
        model, with_features(balanced_df.filter("split = 'test'"), encoding)
    )
    return TrainedForest(model, encoding, train_count, confusion)
