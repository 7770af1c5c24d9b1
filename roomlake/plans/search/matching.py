"""Batch matching of search requests to listings.

Joining on neighbourhood alone would produce a Cartesian product of searches and rooms within each
popular neighbourhood. Instead, the two price limits become part of an equi-join key. The distinct
requested limits are ranked and indexed with a binary indexed tree (Fenwick, "A New Data Structure
for Cumulative Frequency Tables", 1994). A price is within a limit if and only if they share one
node. Rooms are pre-aggregated per node, so each search reads only a few aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.prices import monthly_cost
from roomlake.operators.joins import choose_join_hint, lookup_join, salted_join
from roomlake.operators.ranking import with_running_total
from roomlake.operators.rows import top_per_key
from roomlake.plans.search.scores import score_desc_order, scored_rooms
from roomlake.plans.search.wishes import (
    CRITERIA_COLUMNS,
    explode_address_words,
    has_required_traits,
    extract_search_criteria,
    with_traits,
)
from roomlake.session import materialize

_PRICE_COLUMNS = ("deposit", "rent")
_NODE_KEY = ("word", "deposit_node", "rent_node")

# Node n spans the limits ranked n - lowest_bit(n) + 1 to n. An amount with ``preceding`` limits
# below it is assigned to every node that contains the next limit (the Fenwick update path).
_CONTAINING_NODES_SQL = """filter(
    transform(
        filter(sequence(0, 61), bit -> getbit(preceding, bit) = 0),
        bit -> shiftleft(shiftright(preceding, bit) + 1, bit)),
    node -> node <= total)"""

# Fenwick prefix query: the disjoint nodes that cover all limits up to and including this one.
_COVERING_NODES_SQL = """transform(
    filter(sequence(0, 61), bit -> is_limit = 1 AND getbit(preceding + 1, bit) = 1),
    bit -> shiftleft(shiftright(preceding + 1, bit), bit))"""


def match_counts(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the number of matching rooms and their lowest monthly cost for each request."""
    return with_match_counts(requests, listings).select(
        "request_id", "match_count", "lowest_monthly_cost"
    )


def with_match_counts(
    requests: DataFrame, listings: DataFrame, *keep: str
) -> DataFrame:
    """Return the criteria, ``keep`` and ``match_counts`` columns for each distinct request."""
    searches = materialize(extract_search_criteria(requests, *keep).distinct())
    results = lookup_join(
        searches,
        _match_search_criteria(searches, _aggregate_offers(listings, searches)),
        CRITERIA_COLUMNS,
    )
    return results.fillna(0, ["match_count"])


def matching_pairs(
    searches: DataFrame, rooms: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each search to the rooms that meet its criteria and share its ``extra_keys``.

    Address word, budget and traits are all in the join key, so the pairs need no post-join filter.
    """
    searches = materialize(searches)
    rooms = _filter_by_search_words(rooms, searches)
    tree = _BudgetTree(searches, rooms)
    join_keys = [*_NODE_KEY, *extra_keys]
    indexed_rooms = materialize(tree.file(rooms))
    node_traits = indexed_rooms.select(*join_keys, "traits").distinct()
    matched_criteria = lookup_join(
        tree.cover(searches, *extra_keys), node_traits, join_keys, "inner"
    ).filter(has_required_traits())
    return salted_join(
        lookup_join(
            searches, matched_criteria, [*CRITERIA_COLUMNS, *extra_keys], "inner"
        ),
        indexed_rooms,
        [*join_keys, "traits"],
    )


def recommendations(
    requests: DataFrame, listings: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` matching rooms by score for each request."""
    output_columns = ["room_id", "score", "deposit", "rent", "address"]
    searches = materialize(extract_search_criteria(requests).distinct())
    rooms = scored_rooms(with_traits(listings), "deposit", "rent", "address", "traits")
    rooms = _filter_by_search_words(
        explode_address_words(rooms.select(*output_columns, "traits")), searches
    )
    tree = _BudgetTree(searches, rooms)
    top_per_node = top_per_key(
        tree.file(rooms), [*_NODE_KEY, "traits"], score_desc_order(), count, "node_rank"
    )
    matches = lookup_join(
        tree.cover(searches), top_per_node, _NODE_KEY, "inner"
    ).filter(has_required_traits())
    top_matches = top_per_key(
        matches.select(*CRITERIA_COLUMNS, *output_columns),
        CRITERIA_COLUMNS,
        score_desc_order(),
        count,
        "result_rank",
    )
    return lookup_join(searches, top_matches, CRITERIA_COLUMNS, "inner").select(
        "request_id", "result_rank", *output_columns
    )


def unmet_demand(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Count zero-result searches per neighbourhood by cause: supply, budget or required traits."""
    searches = materialize(
        extract_search_criteria(requests, "visitor_id")
        .filter(F.col("word") != "")
        .distinct()
    )
    offers = _aggregate_offers(listings, searches)
    supply = offers.groupBy("word").agg(F.sum("rooms").alias("listing_count"))
    demand = (
        lookup_join(
            searches, _match_search_criteria(searches, offers), CRITERIA_COLUMNS
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("visitor_id").alias("visitor_count"),
            F.count_if(F.isnull("match_count")).alias("none_affordable"),
            F.count_if(F.col("match_count") == 0).alias("other_wishes"),
        )
    )
    has_rooms = F.col("listing_count").isNotNull()
    return demand.join(supply, "word", "left").select(
        F.col("word").alias("neighbourhood"),
        "request_count",
        "visitor_count",
        F.coalesce("listing_count", F.lit(0)).alias("listing_count"),
        F.when(~has_rooms, F.col("none_affordable")).otherwise(0).alias("no_supply"),
        F.when(has_rooms, F.col("none_affordable")).otherwise(0).alias("over_budget"),
        "other_wishes",
    )


class _BudgetTree:
    """Map search price limits and offer prices to Fenwick tree nodes."""

    def __init__(self, searches: DataFrame, offers: DataFrame):
        def unpivot_prices(df: DataFrame, prefix: str, is_limit: int) -> DataFrame:
            prices = [
                item
                for name in _PRICE_COLUMNS
                for item in (F.lit(name), F.col(prefix + name))
            ]
            pairs = F.explode(F.create_map(*prices)).alias("price", "amount")
            return df.select(pairs, F.lit(is_limit).alias("is_limit"))

        distinct_amounts = (
            unpivot_prices(searches, "max_", 1)
            .union(unpivot_prices(offers, "", 0))
            .filter(F.col("amount").isNotNull())
            .groupBy("price", "amount")
            .agg(F.max("is_limit").alias("is_limit"))
        )
        ranked_amounts = with_running_total(
            distinct_amounts, ["amount"], ["price"], "is_limit"
        )
        nodes_by_role = F.create_map(
            F.lit("holding"),
            F.expr(_CONTAINING_NODES_SQL),
            F.lit("covering"),
            F.expr(_COVERING_NODES_SQL),
        )
        node_arrays = ranked_amounts.select(
            "price", "amount", F.explode(nodes_by_role).alias("role", "nodes")
        )
        self._nodes = materialize(
            node_arrays.withColumn("node", F.explode("nodes")).drop("nodes")
        )
        self._join_hint = choose_join_hint(self._nodes)

    def file(self, offers: DataFrame) -> DataFrame:
        """Expand each offer to one row per pair of nodes containing its deposit and rent."""
        return self._with_nodes(offers, "", "holding")

    def cover(self, searches: DataFrame, *extra_keys: str) -> DataFrame:
        """Expand each distinct set of criteria to one row per pair of nodes covering its budget."""
        return self._with_nodes(
            searches.select(*CRITERIA_COLUMNS, *extra_keys).distinct(),
            "max_",
            "covering",
        )

    def _with_nodes(self, df: DataFrame, prefix: str, role: str) -> DataFrame:
        for price in _PRICE_COLUMNS:
            node_lookup = self._nodes.filter(
                (F.col("price") == price) & (F.col("role") == role)
            ).select(
                F.col("amount").alias(prefix + price),
                F.col("node").alias(f"{price}_node"),
            )
            df = lookup_join(
                df, node_lookup.hint(self._join_hint), [prefix + price], "inner"
            )
        return df


def _filter_by_search_words(rooms: DataFrame, searches: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(rooms, searches.select("word").distinct(), ["word"], "left_semi")
    )


def _aggregate_offers(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Count ``rooms`` by searched address word, deposit, rent and traits."""
    grouped = explode_address_words(with_traits(listings)).groupBy(
        "word", *_PRICE_COLUMNS, "traits"
    )
    return _filter_by_search_words(grouped.agg(F.count("*").alias("rooms")), searches)


def _match_search_criteria(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate matches per distinct set of criteria, omitting sets with no room within budget."""
    tree = _BudgetTree(searches, offers)
    node_aggregates = (
        tree.file(offers)
        .groupBy(*_NODE_KEY, "traits")
        .agg(F.sum("rooms").alias("rooms"), F.min(monthly_cost()).alias("cost"))
    )
    return (
        lookup_join(tree.cover(searches), node_aggregates, _NODE_KEY, "inner")
        .groupBy(*CRITERIA_COLUMNS)
        .agg(
            F.sum(F.when(has_required_traits(), F.col("rooms")).otherwise(0)).alias(
                "match_count"
            ),
            F.min(F.when(has_required_traits(), F.col("cost"))).alias(
                "lowest_monthly_cost"
            ),
        )
    )
