"""Detection of bait listings: adverts likely posted to attract calls rather than to let a room."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district_or_other, replace_commas
from roomlake.functions.floors import floor_label, is_basement, is_rooftop
from roomlake.functions.prices import monthly_cost
from roomlake.functions.values import is_finite
from roomlake.operators.joins import broadcast_if_small, lookup_join
from roomlake.operators.ranking import summarize
from roomlake.plans.agents.near_matches import near_matches
from roomlake.plans.agents.registry import (
    AGENT_KEY,
    UNREGISTERED,
    has_registration_number,
    with_certificate_status,
)
from roomlake.session import materialize

# Thresholds for cheap and very cheap rooms, as a fraction of the peer group's typical cost.
CHEAP_COST_RATIO = 0.7
VERY_CHEAP_COST_RATIO = 0.5

# Pseudo-count given to the parent group's typical cost when shrinking a group's median towards it.
SHRINKAGE_PRIOR_WEIGHT = 3

# Peers share a logarithmic area bucket with this base.
SIZE_BUCKET_RATIO = 1.3

# Minimum score to flag an advert: one strong signal or two weak ones.
BAIT_POINTS = 2

_POSTING_KEY = ("registration_number", "place", "storey", "area")
_PEER_KEY = ("size_class", "is_makeshift", "district")
_PEER_GROUPING_SETS = (_PEER_KEY[:0], _PEER_KEY[:2], _PEER_KEY)


def bait_signs(listings: DataFrame, adverts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute three bait signals, a ``bait_points`` score and an ``is_bait`` flag per listing.

    * ``cost_ratio``: monthly cost relative to the peer median. One point if cheap, two if very
      cheap.
    * ``postings``: the number of IDs the agency has used for this room on a single platform in
      ``adverts``, the full archive. One point for two IDs, two for more.
    * ``unknown_agent``: the agent has no exact or fuzzy match in the registry. One point.
    """
    rooms = materialize(
        _with_posting_key(listings).select(
            "room_id",
            "platform",
            "agent_name",
            *_POSTING_KEY,
            extract_district_or_other("address").alias("district"),
            monthly_cost().alias("monthly_cost"),
        )
    )
    fuzzy_matches = near_matches(rooms, agents).select(*AGENT_KEY, "name_edits")
    signals = with_certificate_status(_with_typical_cost(rooms), agents)
    signals = lookup_join(
        lookup_join(signals, fuzzy_matches, AGENT_KEY),
        _count_postings(adverts),
        _POSTING_KEY,
    )
    signals = signals.select(
        "room_id",
        "platform",
        "district",
        "monthly_cost",
        "typical_cost",
        (F.col("monthly_cost") / F.col("typical_cost")).alias("cost_ratio"),
        F.coalesce("postings", F.lit(1)).alias("postings"),
        ((F.col("certificate_status") == UNREGISTERED) & F.isnull("name_edits")).alias(
            "unknown_agent"
        ),
    )
    ratio = F.col("cost_ratio")
    points = {
        "cheap": F.when(ratio < VERY_CHEAP_COST_RATIO, 2)
        .when(ratio < CHEAP_COST_RATIO, 1)
        .otherwise(0),
        "reposted": F.least(F.col("postings") - 1, F.lit(2)).cast("int"),
        "unknown_agent": F.col("unknown_agent").cast("int"),
    }
    total_points = sum(points.values())
    reasons = F.concat_ws(
        ",", *[F.when(value > 0, name) for name, value in points.items()]
    )
    return signals.withColumns(
        {
            "reasons": reasons,
            "bait_points": total_points,
            "is_bait": total_points >= BAIT_POINTS,
        }
    )


def _with_posting_key(adverts: DataFrame) -> DataFrame:
    normalized_address = F.replace(replace_commas(F.col("address")), F.lit(" "))
    return adverts.withColumns(
        {"place": normalized_address, "storey": floor_label(F.col("floor"))}
    )


def _count_postings(adverts: DataFrame) -> DataFrame:
    is_identifiable = (
        has_registration_number() & (F.col("place") != "") & is_finite(F.col("area"))
    )
    return (
        _with_posting_key(adverts)
        .filter(is_identifiable & F.col("storey").isNotNull())
        .groupBy(*_POSTING_KEY, "platform")
        .agg(F.count_distinct("room_id").alias("ids"))
        .groupBy(*_POSTING_KEY)
        .agg(F.max("ids").alias("postings"))
        .filter("postings > 1")
    )


def _with_typical_cost(rooms: DataFrame) -> DataFrame:
    """Add the median cost of comparable rooms in the district, with hierarchical shrinkage.

    Smaller groups shrink more towards comparable rooms citywide, which in turn shrink towards all
    rooms. Rooftop and basement rooms are legitimately cheap, so they form separate peer groups.
    """
    area, storey = F.col("area"), F.col("storey")
    rooms = rooms.withColumns(
        {
            "size_class": F.when(
                (area > 0) & is_finite(area), F.floor(F.log(SIZE_BUCKET_RATIO, area))
            ),
            "is_makeshift": F.coalesce(
                is_rooftop(storey) | is_basement(storey), F.lit(False)
            ),
        }
    )
    group_keys = [
        F.to_json(F.struct(F.lit(len(keys)), *keys)) for keys in _PEER_GROUPING_SETS
    ]
    peers = rooms.filter("monthly_cost > 0").withColumn(
        "peer_group", F.explode(F.array(*group_keys))
    )
    medians = broadcast_if_small(
        summarize(
            peers.select("peer_group", "monthly_cost"),
            ["peer_group"],
            [F.count("*").alias("peers")],
            {"median": F.col("monthly_cost")},
        )
    )
    median = F.col("median")
    prior = F.col("typical_cost")
    smoothed_median = median + (prior - median) * SHRINKAGE_PRIOR_WEIGHT / (
        F.col("peers") + SHRINKAGE_PRIOR_WEIGHT
    )
    rooms = rooms.withColumn("typical_cost", F.lit(None).cast("double"))
    for group_key in group_keys:
        rooms = lookup_join(
            rooms.withColumn("peer_group", group_key), medians, ["peer_group"]
        )
        rooms = rooms.withColumn(
            "typical_cost", F.coalesce(smoothed_median, median, prior)
        )
        rooms = rooms.drop(*medians.columns)
    return rooms
