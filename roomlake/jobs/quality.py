"""Quality checks for landed and stored data. Invalid rows are quarantined and never fail a run."""

from functools import partial

from pyspark.sql import DataFrame

from roomlake.jobs.warehouse import Warehouse
from roomlake.operators.rows import create_literal_df
from roomlake.plans.feeds.quarantine import REQUIRED_FIELDS, failed_responses
from roomlake.plans.listings import validation
from roomlake.schemas import BIGINT, STRING, record
from roomlake.session import run_concurrently

_RULE_COUNT_SCHEMA = record(
    source=STRING, rule=STRING, failed_rows=BIGINT, total_rows=BIGINT
)


def quarantine_responses(warehouse: Warehouse) -> DataFrame:
    """Quarantine failed responses with their body and reason, partitioned by source and date."""
    failures = failed_responses(
        {name: warehouse.input(name) for name in REQUIRED_FIELDS}
    )
    # Without rebalancing, every join task would write a small file to every output partition.
    rebalanced_df = failures.hint("rebalance", "source", "ds")
    return warehouse.table("quarantine/responses").replace(
        rebalanced_df, ["source", "ds"]
    )


def validate_listings(warehouse: Warehouse) -> DataFrame:
    """Publish both platforms' invalid rows and return failure counts per validation rule."""

    def validate_source(
        source: str, listings: DataFrame, key_columns: list[str]
    ) -> list[tuple]:
        invalid_df = validation.find_invalid_rows(listings, key_columns)
        invalid_df = warehouse.table(f"invalid_rows/{source}").replace(invalid_df)
        total_rows = listings.count()
        return [
            (source, *rule_count, total_rows)
            for rule_count in validation.count_failures_by_rule(invalid_df).items()
        ]

    checks = [
        partial(validate_source, "a_listings", warehouse.listings_a(), ["room_id"]),
        partial(
            validate_source, "b_snapshots", warehouse.snapshots_b(), ["room_id", "ds"]
        ),
    ]
    counts_a, counts_b = run_concurrently(warehouse.spark, checks)
    return create_literal_df(warehouse.spark, counts_a + counts_b, _RULE_COUNT_SCHEMA)
