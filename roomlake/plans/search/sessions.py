"""Sessionization of visitor search requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlake.plans.search.matching import with_match_counts
from roomlake.schemas import TIMESTAMP_NTZ

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    requests: DataFrame, listings: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per visitor session. Inactivity of at least ``gap`` starts a new session.

    The ``outcome`` is 'found' if every search had a match, 'gave_up' if the last had none, and
    otherwise 'recovered'. Searches in the same time bucket of length ``gap`` always share a
    session, so they are pre-aggregated. This limits each window partition to one row per bucket,
    even for high-volume bots.
    """
    gap_micros = gap // timedelta(microseconds=1)
    identified_requests = requests.filter(F.col("visitor_id").isNotNull())
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast(TIMESTAMP_NTZ), "requested_at"
    )
    search = F.struct(
        "at", "request_id", "requested_at", "max_deposit", "max_rent", "match_count"
    )
    buckets = (
        with_match_counts(identified_requests, listings, "visitor_id", "requested_at")
        .withColumn("at", epoch_micros)
        .groupBy("visitor_id", (F.col("at") - F.pmod("at", gap_micros)).alias("slot"))
        .agg(
            F.min(search).alias("first"),
            F.max(search).alias("last"),
            F.count("*").alias("request_count"),
            F.count_if(F.col("match_count") == 0).alias("empty_count"),
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    return (
        buckets.withColumn(
            "pause", F.col("first.at") - F.lag("last.at").over(visitor_window)
        )
        .withColumn(
            "session_no", F.count_if(F.col("pause") >= gap_micros).over(visitor_window)
        )
        .groupBy("visitor_id", "session_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[F.sum(name).alias(name) for name in ("request_count", "empty_count")],
        )
        .selectExpr(
            "first.request_id AS session_id",
            "visitor_id",
            "first.requested_at AS started_at",
            "last.requested_at AS ended_at",
            "request_count",
            "empty_count",
            """CASE WHEN empty_count = 0 THEN 'found' WHEN last.match_count = 0 THEN 'gave_up'
                    ELSE 'recovered' END AS outcome""",
            """last.max_deposit > first.max_deposit OR last.max_rent > first.max_rent
                    AS budget_raised""",
        )
    )
