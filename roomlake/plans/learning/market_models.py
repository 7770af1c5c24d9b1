"""Rental market models: fair cost regression and clustering of similar rooms."""

import itertools
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.prices import monthly_cost
from roomlake.functions.values import is_finite
from roomlake.operators.rows import create_empty_df
from roomlake.operators.sampling import (
    assign_fold,
    repartition_deterministically,
    choose_training_partitions,
)
from roomlake.plans.learning.features import Encoding
from roomlake.plans.learning.forest import SEED
from roomlake.schemas import BIGINT, DOUBLE, INT, STRING, record
from roomlake.session import materialize, run_concurrently
from roomlake.vocabulary import DISTRICTS, FLOOR_LEVELS

COST_FOLDS = 3
NUM_SEGMENTS = 8

# Cauchy scale for each reweighting iteration. A log-cost residual of this size gets weight 0.5.
RESIDUAL_SCALES = (1.0, 0.5, 0.5)

_COST_ENCODING = Encoding({"floor_level": FLOOR_LEVELS, "district": DISTRICTS})
_COST_ESTIMATE_SCHEMA = record(
    room_id=STRING, monthly_cost=DOUBLE, estimated_cost=DOUBLE, cost_ratio=DOUBLE
)
_SEGMENT_SCHEMA = record(room_id=STRING, segment=INT, segment_size=BIGINT)


def fair_costs(scoring: DataFrame) -> DataFrame:
    """Compare each room's monthly cost with an estimate from size, floor, district and facilities.

    The regression is log-linear, so feature effects are multiplicative. Estimates are out-of-fold:
    each fold is scored by a model trained on all other folds. A Cauchy loss limits the influence
    of price outliers, and a saturating size transform does the same for area outliers.
    If there is only one room, there is nothing to compare it with and its ratio is 1.
    """
    cost = F.col("monthly_cost")
    source_columns = ["area", "facility_count", *_COST_ENCODING.categories]
    rooms = materialize(
        _filter_priced_rooms(scoring).select("room_id", cost, *source_columns)
    )
    finite_area = F.when(is_finite(F.col("area")), F.col("area"))
    has_multiple_rooms, median_area = rooms.agg(
        F.min("room_id") < F.max("room_id"), F.percentile_approx(finite_area, 0.5)
    ).first()
    if not has_multiple_rooms:
        return rooms.select("room_id", cost, cost, F.lit(1.0)).toDF(
            *_COST_ESTIMATE_SCHEMA.names
        )

    size = F.atan(F.log(F.col("area") / (median_area or 1.0)))
    input_columns = ["size", "size_squared", "facility_count", *_COST_ENCODING.columns]
    rooms = _COST_ENCODING.encode(rooms).withColumns(
        {
            "size": size,
            "size_squared": size * size,
            "fold": _assign_folds(rooms),
            "label": F.log(cost),
        }
    )
    features_df = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(rooms)
    features_df = materialize(
        features_df.select("room_id", cost, "features", "label", "fold")
    )
    fit_tasks = [
        partial(_estimate_fold, features_df, fold) for fold in range(COST_FOLDS)
    ]
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(rooms.sparkSession, fit_tasks)
    )
    estimated_cost = F.exp("prediction")
    return predictions.select(
        "room_id", cost, estimated_cost, cost / estimated_cost
    ).toDF(*_COST_ESTIMATE_SCHEMA.names)


def segments(scoring: DataFrame, fit_partitions: int | None = None) -> DataFrame:
    """Cluster rooms with k-means on standardised size, cost and facility count."""
    feature_columns = {
        "size": F.log("area"),
        "cost": F.log("monthly_cost"),
        "facilities": F.col("facility_count").cast("double"),
    }
    valid_rooms = _filter_priced_rooms(scoring).filter(is_finite(F.col("area")))
    rooms = materialize(
        valid_rooms.withColumns(feature_columns).select("room_id", *feature_columns)
    )
    row_count, *feature_stats = rooms.agg(
        F.count("*"),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_columns]
    ).first()
    if not row_count:
        return create_empty_df(scoring.sparkSession, _SEGMENT_SCHEMA)

    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_columns, feature_stats)
    ]
    features_df = rooms.select(
        "room_id", array_to_vector(F.array(*standardised)).alias("features")
    )
    partitions = fit_partitions or choose_training_partitions(row_count)
    features_df = materialize(
        repartition_deterministically(features_df, partitions, "room_id")
    )
    k_means = KMeans(
        k=NUM_SEGMENTS, predictionCol="segment", maxIter=50, tol=0.005, seed=SEED
    )
    clustered_df = k_means.fit(features_df).transform(features_df).drop("features")
    # Small enough to broadcast: one row per segment.
    segment_sizes = clustered_df.groupBy("segment").agg(
        F.count("*").alias("segment_size")
    )
    return clustered_df.join(F.broadcast(segment_sizes), "segment").select(
        _SEGMENT_SCHEMA.names
    )


def _filter_priced_rooms(scoring: DataFrame) -> DataFrame:
    rooms = scoring.withColumn("monthly_cost", monthly_cost())
    return rooms.filter((F.col("area") > 0) & (F.col("monthly_cost") > 0))


def _assign_folds(rooms: DataFrame) -> Column:
    """Assign random folds, retrying with a new seed in the rare case that all rooms share a fold."""
    candidates = (
        assign_fold("room_id", COST_FOLDS, seed) for seed in itertools.count(SEED)
    )
    return next(
        fold for fold in candidates if rooms.agg(F.min(fold) < F.max(fold)).first()[0]
    )


def _estimate_fold(rooms: DataFrame, fold: int) -> DataFrame:
    """Predict the log cost for ``fold`` with a model trained on the other folds.

    Uses iteratively reweighted least squares, starting from the median cost.
    """
    train_df = rooms.filter(F.col("fold") != fold)
    median = train_df.agg(F.percentile_approx("label", 0.5)).first()[0]
    predictions = train_df.withColumn("prediction", F.lit(median))
    # The one-hot columns are collinear (they sum to 1); a small ridge penalty keeps the fit solvable.
    regression = LinearRegression(
        solver="normal", regParam=1e-4, standardization=False, weightCol="weight"
    )
    for scale in RESIDUAL_SCALES:
        weight = 1 / (1 + ((F.col("label") - F.col("prediction")) / scale) ** 2)
        model = regression.fit(
            predictions.withColumn("weight", weight).drop("prediction")
        )
        predictions = model.transform(train_df)
    return model.transform(rooms.filter(F.col("fold") == fold))
