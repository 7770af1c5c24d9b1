"""Feature, sampling and model evaluation queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomlake.operators.sampling import DRAW_COLUMN, split_rows, with_random_draws
from roomlake.plans.learning import (
    assessment,
    features,
    forest,
    market_models,
    monitoring,
)
from roomlake.plans.learning.features import FIXED_ENCODING, Encoding
from roomlake.plans.listings.current import served_listings
from roomlake.session import materialize
from roomlake.sources.inputs import read_input

BACKTEST_START_DATE = date(2024, 8, 10)


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for the served listings."""
    return features.scoring_rows(served_listings(spark, data_dir))


def encode_fixed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring rows with the 38 indicators shared by training and scoring."""
    return FIXED_ENCODING.encode(scoring_rows(spark, data_dir))


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the training data's majority class to the size of the minority class."""
    return forest.undersample_majority(_read_training_rows(spark, data_dir)).drop(
        DRAW_COLUMN
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with exactly 20% assigned to the test split."""
    randomized_df = with_random_draws(_read_training_rows(spark, data_dir), forest.SEED)
    return split_rows(randomized_df, forest.TEST_PERCENT).drop(DRAW_COLUMN)


def close_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close rate overall and by individual feature value."""
    return monitoring.close_rates(_read_training_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring data."""
    return monitoring.drift(
        _read_training_rows(spark, data_dir), scoring_rows(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the offline status classifier and rank its features by importance."""
    training = materialize(_read_training_rows(spark, data_dir))
    return assessment.rank_feature_importances(
        spark, forest.train_and_test(training, Encoding.learned_from(training))
    )


def tune_status_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six hyperparameter combinations and flag the most accurate."""
    return assessment.cross_validate(_read_training_rows(spark, data_dir))


def backtest_status_model(
    spark: SparkSession, data_dir: str, test_from: date = BACKTEST_START_DATE
) -> DataFrame:
    """Return labels from ``test_from`` on, with predictions from a forest fitted on earlier ones."""
    return assessment.backtest(_read_training_rows(spark, data_dir, "ds"), test_from)


def estimate_fair_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's monthly cost with the estimated cost of a comparable room."""
    return market_models.fair_costs(scoring_rows(spark, data_dir))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each room to one of eight market segments."""
    return market_models.segments(scoring_rows(spark, data_dir))


def _read_training_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return features.training_rows(
        read_input(spark, data_dir, "closed_status"), extra_columns
    )
