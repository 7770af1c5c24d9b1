"""Reports over a warehouse's stored tables.

Each report applies the same transformation as the query of the same name, but reads the tables
published by the daily run instead of merging the platforms again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roomlake.jobs.listings import current_adverts, serving_listings
from roomlake.jobs.registry import current_agents
from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.agents import bait, near_matches, registry
from roomlake.plans.dashboards import market
from roomlake.plans.duplicates import addresses, offers, same_room
from roomlake.plans.geo import comparables, maps, surroundings
from roomlake.plans.history import changes, prices, stays
from roomlake.plans.learning import assessment, market_models, monitoring
from roomlake.plans.listings import labels, merge
from roomlake.plans.search import matching, scores
from roomlake.plans.sketches import estimates

Reader = Callable[[Warehouse], DataFrame]


def _make_input_reader(name: str) -> Reader:
    return lambda warehouse: warehouse.input(name)


def _stored(name: str) -> Reader:
    return lambda warehouse: warehouse.table(name).read()


def _read_all_adverts(warehouse: Warehouse) -> DataFrame:
    return merge.union_adverts(warehouse.listings_a(), warehouse.snapshots_b())


_places = _make_input_reader("places")
_requests = _make_input_reader("search_requests")
_training = _stored("training_rows")
_scoring = _stored("scoring_rows")
_snapshots = Warehouse.snapshots_b
_labels = Warehouse.labels

# Maps each report name to its transformation, followed by one reader per argument.
REPORTS: dict[str, tuple] = {
    "agent_verification": (registry.verdicts, serving_listings, current_agents),
    "registry_near_matches": (
        near_matches.near_matches,
        serving_listings,
        current_agents,
    ),
    "detect_bait_listings": (
        bait.bait_signs,
        serving_listings,
        _read_all_adverts,
        current_agents,
    ),
    "district_agency_leaders": (market.agency_leaders, _stored("cleaned_listings")),
    "rent_summary_cube": (market.rent_cube, _scoring),
    "merge_lineage": (offers.lineage, current_adverts),
    "platform_overlap": (offers.overlap, current_adverts),
    "agency_networks": (offers.agency_networks, current_adverts),
    "near_duplicate_listings": (same_room.look_alike_pairs, serving_listings),
    "same_room_clusters": (same_room.clusters, serving_listings),
    "standardize_addresses": (addresses.standard_addresses, current_adverts),
    "service_area_listings": (maps.in_service_area, serving_listings),
    "price_map_tiles": (maps.price_tiles, _stored("price_map_points")),
    "listing_hotspots": (maps.hotspots, serving_listings),
    "nearby_facilities": (surroundings.measured_facilities, serving_listings, _places),
    "outdated_facilities": (
        surroundings.outdated_facilities,
        serving_listings,
        _places,
    ),
    "nearest_places": (surroundings.nearest_places, serving_listings, _places),
    "facility_radius_coverage": (
        surroundings.radius_coverage,
        serving_listings,
        _places,
    ),
    "station_area_rents": (surroundings.station_areas, serving_listings, _places),
    "comparable_listings": (comparables.comparable_listings, serving_listings),
    "snapshot_change_feed": (changes.change_feed, _snapshots),
    "listing_spells": (stays.spells, _snapshots),
    "time_on_market_curve": (stays.survival_curves, _snapshots),
    "daily_market_flow": (stays.market_flow, _snapshots),
    "district_rent_trend": (prices.rent_trend, _snapshots),
    "relisted_rooms": (stays.relistings, _snapshots),
    "latest_labels": (labels.last_labels, _labels),
    "contradicted_labels": (labels.contradicted_labels, _labels, current_adverts),
    "close_rate_by_feature": (monitoring.close_rates, _training),
    "feature_drift": (monitoring.drift, _training, _scoring),
    "tune_status_forest": (assessment.cross_validate, _training),
    "estimate_fair_cost": (market_models.fair_costs, _scoring),
    "listing_segments": (market_models.segments, _scoring),
    "recommendation_scores": (scores.scored_rooms, serving_listings),
    "district_top_listings": (scores.top_listings, serving_listings),
    "search_match_counts": (matching.match_counts, _requests, serving_listings),
    "search_recommendations": (matching.recommendations, _requests, serving_listings),
    "unmet_search_demand": (matching.unmet_demand, _requests, serving_listings),
    "approx_price_quantiles": (estimates.price_quantiles, _read_all_adverts),
    "approx_heavy_agencies": (estimates.heavy_agencies, _snapshots),
}


def build_report(warehouse: Warehouse, report: str) -> DataFrame:
    """Compute a report from the warehouse's current tables and overwrite its output table."""
    transform, *readers = REPORTS[report]
    report_df = transform(*[reader(warehouse) for reader in readers])
    return warehouse.table(f"reports/{report}").replace(report_df)
