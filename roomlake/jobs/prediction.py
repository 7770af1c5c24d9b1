"""Train and evaluate the listing status model, and write its predictions to the serving table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.jobs.listings import apply_statuses, serving_listings
from roomlake.jobs.warehouse import LabelOrigin, Warehouse
from roomlake.operators.rows import create_literal_df
from roomlake.plans.learning import assessment, features, forest
from roomlake.plans.learning.features import Encoding
from roomlake.plans.listings.labels import drop_superseded_labels
from roomlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SMALLINT,
    STRING,
    TRAINING_ROW_SCHEMA,
    record,
)

ACCURACY_SCHEMA = record(training_date=DATE, accuracy=DOUBLE)
PREDICTION_SCHEMA = record(
    room_id=STRING, status=SMALLINT, close_probability=DOUBLE, ds=DATE
)
PREVIEW_ROWS = 5

_TUNING_REPORT = "reports/tune_status_forest"
_TRAINING_RUN_SCHEMA = record(
    training_date=DATE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    correct_rows=BIGINT,
    accuracy=DOUBLE,
)


def build_training_table(
    warehouse: Warehouse, run_date: date, last_label_only: bool = False
) -> DataFrame:
    """Overwrite the training table and quarantine labels with an unparseable floor.

    Platform B's labels for the run date arrive after training and are deferred to the next day.
    A room that went stale and later closed keeps both labels unless ``last_label_only`` is set.
    """
    labels = warehouse.labels(before=(run_date, LabelOrigin.SNAPSHOT_B))
    if last_label_only:
        labels = drop_superseded_labels(labels)
    warehouse.table("quarantine/label_floors").replace(
        features.find_unparseable_floors(labels)
    )
    return warehouse.table("training_rows").replace(features.training_rows(labels))


def train_model(
    warehouse: Warehouse,
    run_date: date,
    depth: int | None = None,
    smallest_leaf: int = forest.MIN_LEAF_SIZE,
    fit_partitions: int | None = None,
) -> DataFrame:
    """Fit a random forest on the training table, save it and log its accuracy for the run date.

    Tree count and max depth come from the stored tuning report if it exists and no ``depth``
    is given.
    """
    hyperparams = {"depth": depth} if depth else _load_tuned_params(warehouse)
    hyperparams["smallest_leaf"] = smallest_leaf
    training_df = _read_training_table(warehouse)
    result = forest.train_and_test(
        training_df, fit_partitions=fit_partitions, **hyperparams
    )
    test_metrics = result.test
    warehouse.output("status_model").write(result.model.save)
    metrics_row = (
        run_date,
        result.train_rows,
        test_metrics.rows,
        test_metrics.correct_rows,
        test_metrics.accuracy,
    )
    metrics_df = create_literal_df(warehouse.spark, [metrics_row], _TRAINING_RUN_SCHEMA)
    warehouse.by_day("model_accuracy")[run_date].replace(
        metrics_df.select(ACCURACY_SCHEMA.names)
    )
    return metrics_df


def load_status_model(warehouse: Warehouse) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(
        warehouse.output("status_model").location()
    )


def score_listings(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Score the serving listings with the saved model and write the run date's predictions."""
    rooms = features.scoring_rows(serving_listings(warehouse))
    rooms = warehouse.table("scoring_rows").replace(rooms)
    predictions = (
        forest.predict(load_status_model(warehouse), forest.with_features(rooms))
        .withColumns({"status": F.col("predicted"), "ds": F.lit(run_date)})
        .select(PREDICTION_SCHEMA.names)
    )
    return warehouse.by_day("predictions")[run_date].replace(predictions)


def retrain(warehouse: Warehouse, run_date: date) -> dict[str, int]:
    """Run the stages of ``predict_statuses`` that depend only on the labels."""
    run_stage = partial(_run_stage_once, warehouse, run_date)
    get_label_versions = partial(label_inputs, warehouse, run_date)
    get_input_versions = partial(warehouse.versions, "training_rows", _TUNING_REPORT)
    counts = run_stage("training_rows", build_training_table, get_label_versions)
    return counts | run_stage("model_accuracy", train_model, get_input_versions)


def predict_statuses(warehouse: Warehouse, run_date: date) -> dict[str, int]:
    """Retrain, score and update the serving table.

    A rerun skips completed stages whose inputs are unchanged. Returns the row count of each
    table written.
    """
    counts = retrain(warehouse, run_date)
    get_input_versions = partial(warehouse.versions, "status_model", "serving_listings")
    counts |= _run_stage_once(
        warehouse, run_date, "scoring_rows", score_listings, get_input_versions
    )
    predictions = warehouse.by_day("predictions")[run_date].read(PREDICTION_SCHEMA)
    return counts | {"serving_listings": apply_statuses(warehouse, predictions).count()}


def label_inputs(warehouse: Warehouse, run_date: date) -> list:
    """Return the versions of the label partitions used for training on the run date."""
    return warehouse.label_versions(before=(run_date, LabelOrigin.SNAPSHOT_B))


def fit_category_encoding(warehouse: Warehouse) -> DataFrame:
    """Fit and apply a one-hot encoding on the training table, and report the feature names."""
    training_df = _read_training_table(warehouse)
    encoding = Encoding.learned_from(training_df)
    warehouse.report("learned_slots", dict(enumerate(encoding.slot_names)))
    encoded_df = encoding.with_slots(
        training_df.select("room_id", "status", *encoding.categories)
    )
    return encoded_df.drop(*encoding.categories)


def evaluate_model(warehouse: Warehouse) -> DataFrame:
    """Log a training data preview, evaluate a new model offline and return its confusion matrix."""
    training_df = _read_training_table(warehouse)
    preview = [row.asDict() for row in training_df.head(PREVIEW_ROWS)]
    warehouse.report("training_preview", {"rows": preview})
    result = forest.train_and_test(training_df, Encoding.learned_from(training_df))
    return assessment.confusion_matrix(warehouse.spark, result.test)


def _run_stage_once(
    warehouse: Warehouse,
    day: date,
    table: str,
    job: Callable[..., DataFrame],
    inputs: Callable,
) -> dict[str, int]:
    return warehouse.once(
        day, table, lambda: {table: job(warehouse, day).count()}, inputs
    )


def _read_training_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("training_rows").read(TRAINING_ROW_SCHEMA)


def _load_tuned_params(warehouse: Warehouse) -> dict[str, int]:
    report = warehouse.table(_TUNING_REPORT)
    if not report.exists():
        return {}
    best_params = report.read().filter("chosen").first()
    return {"trees": best_params.tree_count, "depth": best_params.max_depth}
