"""Training data profiling and feature drift between the training and scoring data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.operators.ranking import quantile, rank_distinct_values
from roomlake.operators.rows import create_literal_df
from roomlake.plans.learning.features import MEASURES
from roomlake.schemas import STRING, record
from roomlake.session import materialize
from roomlake.vocabulary import ALL, CLOSED, UNCLOSED

RENT_BAND_WIDTH = 10
TOP_RENT_BAND = 200
DRIFT_BUCKETS = 10

_CATEGORICAL_FEATURES = ("floor_level", "district", "direction", "facility_count")


def close_rates(training: DataFrame) -> DataFrame:
    """Compute class balance overall and by district, floor level, facility count and rent band."""
    clamped_rent = F.least(F.greatest("rent", F.lit(0)), F.lit(TOP_RENT_BAND))
    rent_band = F.when(F.isnull("rent"), "unknown").otherwise(
        (clamped_rent - clamped_rent % RENT_BAND_WIDTH).cast("string")
    )
    buckets = {
        name: F.col(name) for name in ("district", "floor_level", "facility_count")
    }
    closed_count = F.count_if(F.col("status") == CLOSED)
    return (
        training.select(
            "status", _explode_buckets({**buckets, "rent": rent_band, ALL: F.lit(ALL)})
        )
        .groupBy("feature", "bucket")
        .agg(
            closed_count.alias("closed_rows"),
            F.count_if(F.col("status") == UNCLOSED).alias("unclosed_rows"),
            (closed_count / F.count("*")).alias("close_rate"),
        )
    )


def drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each feature.

    Continuous features are bucketed by the training deciles. Add-one smoothing on both datasets
    keeps the PSI finite when a bucket is empty.
    """
    training = materialize(training)
    deciles = _compute_deciles(training)
    buckets = {name: F.col(name) for name in _CATEGORICAL_FEATURES}
    for name in MEASURES:
        exceeds_decile = [
            (F.col(name).cast("double") > decile).cast("int")
            for decile in deciles.get(name, [])
        ]
        buckets[name] = F.when(F.col(name).isNotNull(), sum(exceeds_decile))

    def bucketize(df: DataFrame, is_training: bool) -> DataFrame:
        return df.select(
            F.lit(is_training).alias("is_training"), _explode_buckets(buckets)
        )

    bucket_counts = materialize(
        bucketize(training, True)
        .union(bucketize(scoring, False))
        .groupBy("feature", "bucket")
        .agg(
            (F.count_if("is_training") + 1).alias("trained"),
            (F.count_if(~F.col("is_training")) + 1).alias("scored"),
        )
    )
    # Small enough to broadcast: one row for each of the eight features.
    feature_totals = bucket_counts.groupBy("feature").agg(
        F.sum("trained").alias("all_trained"), F.sum("scored").alias("all_scored")
    )
    scoring_share, training_share = (
        F.col(name) / F.col(f"all_{name}") for name in ("scored", "trained")
    )
    psi_df = (
        bucket_counts.join(F.broadcast(feature_totals), "feature")
        .groupBy("feature")
        .agg(
            F.count("*").alias("bucket_count"),
            F.sum(
                (scoring_share - training_share) * F.log(scoring_share / training_share)
            ).alias("psi"),
        )
    )
    features = create_literal_df(
        bucket_counts.sparkSession, [[name] for name in buckets], record(feature=STRING)
    )
    return features.join(psi_df, "feature", "left").fillna(0)


def _compute_deciles(training: DataFrame) -> dict[str, list[float]]:
    measure_columns = {name: F.col(name).cast("double") for name in MEASURES}
    deciles = F.array(
        *[quantile(step, DRIFT_BUCKETS) for step in range(1, DRIFT_BUCKETS)]
    )
    deciles_df = (
        rank_distinct_values(training, [], measure_columns)
        .groupBy("measure")
        .agg(deciles)
    )
    return dict(deciles_df.take(len(MEASURES)))


def _explode_buckets(buckets: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one (feature, bucket) row per entry."""
    pairs = [
        F.struct(F.lit(name).alias("feature"), bucket.cast("string").alias("bucket"))
        for name, bucket in buckets.items()
    ]
    return F.inline(F.array(*pairs))
