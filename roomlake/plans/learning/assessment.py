"""Offline evaluation of the listing status classifier."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.operators.joins import lookup_join
from roomlake.operators.rows import create_literal_df
from roomlake.operators.sampling import assign_fold, choose_training_partitions
from roomlake.plans.learning import forest
from roomlake.plans.learning.depths import count_correct_by_depth
from roomlake.plans.learning.features import NUMERIC_FEATURES
from roomlake.plans.learning.forest import Confusion, TrainedForest
from roomlake.schemas import BIGINT, BOOLEAN, DOUBLE, INT, SMALLINT, STRING, record
from roomlake.session import materialize, run_concurrently

TREE_COUNTS = (20, 100)
DEPTHS = (5, 10, 15)
NUM_FOLDS = 3

_CONFUSION_SCHEMA = record(
    actual=SMALLINT,
    predicted=SMALLINT,
    row_count=BIGINT,
    test_rows=BIGINT,
    accuracy=DOUBLE,
)
_IMPORTANCE_SCHEMA = record(feature=STRING, importance=DOUBLE, importance_rank=INT)
_TUNING_RESULT_SCHEMA = record(
    tree_count=INT,
    max_depth=INT,
    evaluated_rows=BIGINT,
    accuracy=DOUBLE,
    chosen=BOOLEAN,
)


def confusion_matrix(spark: SparkSession, confusion: Confusion) -> DataFrame:
    """Return the four confusion matrix cells, each with the test set size and overall accuracy."""
    cells = [
        (*cell, count, confusion.rows, confusion.accuracy)
        for cell, count in confusion.counts.items()
    ]
    return create_literal_df(spark, cells, _CONFUSION_SCHEMA)


def rank_feature_importances(spark: SparkSession, trained: TrainedForest) -> DataFrame:
    """Rank the features by mean decrease in impurity."""
    feature_names = [*NUMERIC_FEATURES, *trained.encoding.slot_names]
    importances = trained.model.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(feature_names, importances), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(spark, rows, _IMPORTANCE_SCHEMA)


def cross_validate(
    training: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    fit_partitions: int | None = None,
) -> DataFrame:
    """Return the cross-validated accuracy of each parameter combination and flag the best one.

    Ties go to the cheapest model. Folds are grouped by room so that repeated labels cannot leak
    into validation. Only the deepest forest is fitted per fold and tree count, because the
    shallower ones can be derived by truncating it.
    """
    balanced_df = forest.undersample_majority(training).withColumn(
        "fold", assign_fold("room_id", NUM_FOLDS, forest.SEED)
    )
    features_df = forest.with_features(balanced_df)
    row_count = balanced_df.count()
    partitions = fit_partitions or choose_training_partitions(
        row_count, fits_at_once=NUM_FOLDS
    )

    def build_fold_training_set(fold: int) -> DataFrame:
        return forest.build_training_set(
            balanced_df.filter(F.col("fold") != fold), partitions=partitions
        )

    training_sets = run_concurrently(
        balanced_df.sparkSession,
        [partial(build_fold_training_set, fold) for fold in range(NUM_FOLDS)],
    )

    def evaluate_fold(num_trees: int, fold: int) -> dict[int, int]:
        model = forest.fit(training_sets[fold], num_trees, max(depths))
        return count_correct_by_depth(
            model, features_df.filter(F.col("fold") == fold), depths
        )

    # Each running fit caches its training data, so limit concurrency to what keeps the cores busy.
    max_concurrency = max(
        2,
        math.ceil(
            3 * balanced_df.sparkSession.sparkContext.defaultParallelism / partitions
        ),
    )
    trials = list(product(sorted(tree_counts, reverse=True), range(NUM_FOLDS)))
    fit_tasks = [partial(evaluate_fold, *trial) for trial in trials]
    param_grid = sorted(product(tree_counts, depths))
    correct_counts = dict.fromkeys(param_grid, 0)
    for (num_trees, _), counts in zip(
        trials, run_concurrently(balanced_df.sparkSession, fit_tasks, max_concurrency)
    ):
        for depth, count in counts.items():
            correct_counts[num_trees, depth] += count

    best_params = max(param_grid, key=correct_counts.get)
    results = [
        (*params, row_count, correct_counts[params] / row_count, params == best_params)
        for params in param_grid
    ]
    return create_literal_df(balanced_df.sparkSession, results, _TUNING_RESULT_SCHEMA)


def backtest(dated_training: DataFrame, test_from: date) -> DataFrame:
    """Train on labels before ``test_from`` and predict those on or after it.

    Rooms in the test set are excluded from training.
    """
    dated_training = materialize(dated_training)
    test_df = dated_training.filter(F.col("ds") >= test_from)
    history_df = dated_training.filter(F.col("ds") < test_from).drop("ds")
    train_df = lookup_join(
        history_df, test_df.select("room_id").distinct(), ["room_id"], "left_anti"
    )
    model = forest.fit(forest.build_training_set(forest.undersample_majority(train_df)))
    predictions = forest.predict(model, forest.with_features(test_df))
    return predictions.select(
        "room_id", "ds", "status", "close_probability", "predicted"
    )
