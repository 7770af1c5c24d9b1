"""Brute-force Python reference implementations of the connected-component queries."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from tests.support import fetch_sql_rows


def expected_rows(data_dir, name):
    """Return a query's expected rows by brute force, falling back to its SQL definition."""
    return (
        BRUTE_FORCE_QUERIES[name](data_dir)
        if name in BRUTE_FORCE_QUERIES
        else fetch_sql_rows(data_dir, name)
    )


def same_room_clusters(data_dir):
    listings_sql = "SELECT room_id, registration_number FROM result"
    agency_by_room = dict(
        fetch_sql_rows(data_dir, "publish_serving_listings", listings_sql)
    )
    edges = [row[:2] for row in fetch_sql_rows(data_dir, "near_duplicate_listings")]
    return [
        (
            room_id,
            min(cluster),
            len(cluster),
            len({agency_by_room[room] for room in cluster} - {None, ""}),
        )
        for room_id, cluster in _connected_components(agency_by_room, edges).items()
    ]


def agency_networks(data_dir):
    adverts_sql = """SELECT registration_number, address, floor, deposit, rent, maintenance_fee
                FROM result WHERE registration_number <> ''"""
    adverts = fetch_sql_rows(data_dir, "current_adverts", adverts_sql)
    agencies_by_offer = defaultdict(set)
    for agency, address, *terms in adverts:
        if address:
            agencies_by_offer[address, *terms].add(agency)
    edges = {
        edge
        for agencies in agencies_by_offer.values()
        for edge in combinations(sorted(agencies), 2)
    }
    degrees = Counter(agency for edge in edges for agency in edge)
    return [
        (agency, degrees[agency], min(network), len(network))
        for agency, network in _connected_components(
            {row[0] for row in adverts}, edges
        ).items()
    ]


def listing_hotspots(data_dir):
    coordinates_sql = "SELECT latitude, longitude FROM result WHERE located"
    room_counts = Counter(
        (math.floor(latitude * 500), math.floor(longitude * 400))
        for latitude, longitude in fetch_sql_rows(
            data_dir, "served_rooms", coordinates_sql
        )
    )
    dense_cells = [
        cell
        for cell, count in room_counts.items()
        if count * len(room_counts) >= 2 * room_counts.total()
    ]
    adjacent_pairs = [
        pair for pair in combinations(dense_cells, 2) if math.dist(*pair) < 2
    ]
    rows = []
    for cell, hotspot in _connected_components(dense_cells, adjacent_pairs).items():
        hotspot_id = min(y * 100_000 + x for y, x in hotspot)
        rows.append(
            (
                *cell,
                room_counts[cell],
                hotspot_id,
                len(hotspot),
                sum(map(room_counts.get, hotspot)),
            )
        )
    return rows


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


BRUTE_FORCE_QUERIES = {
    "same_room_clusters": same_room_clusters,
    "agency_networks": agency_networks,
    "listing_hotspots": listing_hotspots,
}
