"""Orchestration of the daily pipeline."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame

from roomlake.jobs import listings, platform_a, platform_b, prediction, registry
from roomlake.jobs.warehouse import Warehouse
from roomlake.operators.rows import create_literal_df
from roomlake.schemas import BIGINT, DATE, STRING, record
from roomlake.session import run_concurrently

_OUTPUT_COUNT_SCHEMA = record(output_name=STRING, ds=DATE, row_count=BIGINT)


def run_day(warehouse: Warehouse, run_date: date, download: str) -> DataFrame:
    """Run all nine daily jobs and return the row count of each output.

    1. Load the registry from ``download``; label platform A.
    2. Sync platform A; ingest platform B.
    3. Merge the platforms.
    4. Build the analytics tables; publish the serving table.
    5. Predict statuses for the serving table; label rooms delisted from platform B.

    Jobs within a step run concurrently. The model depends only on the labels from step 1 and is
    trained during steps 2 to 4; if training fails, step 5 doesn't start. Any other failure stops
    the downstream steps, and the next run for that date resumes the unfinished stages. Until a
    later date has been synced, a rerun also reprocesses stages that have new or corrected
    responses, or whose tables were modified by other jobs.
    """
    counts: dict[str, int] = {}
    is_past_date = (
        warehouse.by_day("a_listings").last_key() or ""
    ) > run_date.isoformat()
    partition_a, partition_b = (
        f"{name}/ds={run_date}" for name in ("a_listings", "b_snapshots")
    )

    def run_stage(
        name: str, action: Callable[[], dict], get_inputs: Callable | None = None
    ) -> None:
        counts.update(
            warehouse.once(run_date, name, action, None if is_past_date else get_inputs)
        )

    def run_table_stage(
        name: str, job: Callable[[], DataFrame], *input_tables: str
    ) -> None:
        run_stage(
            name,
            lambda: {name: job().count()},
            partial(warehouse.versions, *input_tables),
        )

    def run_feed_stage(
        name: str, job: Callable[[], DataFrame], versions: list[str]
    ) -> None:
        run_stage(name, lambda: {name: job().count()}, lambda: versions)

    def get_feed_versions(*names: str, since: date = run_date) -> list[str]:
        """Capture input versions before a stage, so files that land mid-run count as unread."""
        daily_versions = [
            item
            for name in names
            for item in sorted(warehouse.input_versions(name).items())
        ]
        return [version for day, version in daily_versions if since <= day <= run_date]

    def bind_job(job: Callable) -> Callable:
        return partial(job, warehouse, run_date)

    def load_registry() -> None:
        run_table_stage(
            "refresh_agent_registry",
            partial(registry.refresh_agents, warehouse, download),
        )

    get_sync = cache(bind_job(platform_a.DailySync))
    get_cell_versions = cache(partial(get_feed_versions, "a_cell_responses"))

    def label_platform_a() -> None:
        run_feed_stage(
            "sync_labels_a", lambda: get_sync().append_labels(), get_cell_versions()
        )

    def sync_platform_a() -> None:
        detail_versions = get_feed_versions("a_item_responses") + get_feed_versions(
            "a_agent_responses", since=date.min
        )
        run_feed_stage(
            "sync_listings_a",
            lambda: get_sync().update_listings(),
            get_cell_versions() + detail_versions,
        )

    def ingest_platform_b() -> None:
        response_versions = get_feed_versions("b_page_responses", "b_room_responses")
        run_feed_stage(
            "ingest_snapshot_b", bind_job(platform_b.ingest_snapshot), response_versions
        )

    def run_analytics() -> None:
        get_inputs = partial(warehouse.versions, "merged_listings", "agents")
        run_stage("build_analytics", partial(_analytics_counts, warehouse), get_inputs)

    def publish() -> None:
        job = partial(listings.publish_serving, warehouse)
        run_table_stage("publish_serving_listings", job, "merged_listings")

    def refresh_listings() -> None:
        run_concurrently(warehouse.spark, [sync_platform_a, ingest_platform_b])
        run_table_stage(
            "merge_platforms",
            bind_job(listings.merge_platforms),
            partition_a,
            partition_b,
        )
        run_concurrently(warehouse.spark, [run_analytics, publish])

    def train() -> None:
        # A run for a past date may overwrite the newer model only if its prediction is unfinished.
        if not is_past_date:
            get_label_inputs = bind_job(prediction.label_inputs)
            warehouse.once(
                run_date, "training", bind_job(prediction.retrain), get_label_inputs
            )

    def get_prediction_inputs() -> list:
        return warehouse.versions("serving_listings") + prediction.label_inputs(
            warehouse, run_date
        )

    def predict() -> None:
        run_stage(
            "daily_status_prediction",
            bind_job(_prediction_counts),
            get_prediction_inputs,
        )

    def label_platform_b() -> None:
        previous_partition_b = f"b_snapshots/ds={run_date - timedelta(days=1)}"
        run_table_stage(
            "label_closed_b",
            bind_job(platform_b.label_closed),
            partition_b,
            previous_partition_b,
        )

    run_concurrently(warehouse.spark, [load_registry, label_platform_a])
    run_concurrently(warehouse.spark, [refresh_listings, train])
    run_concurrently(warehouse.spark, [predict, label_platform_b])

    rows = [(name, run_date, count) for name, count in sorted(counts.items())]
    return create_literal_df(warehouse.spark, rows, _OUTPUT_COUNT_SCHEMA)


def _analytics_counts(warehouse: Warehouse) -> dict[str, int]:
    counts = {
        name: df.count() for name, df in listings.build_analytics(warehouse).items()
    }
    return {"build_analytics": counts.pop("cleaned_listings"), **counts}


def _prediction_counts(warehouse: Warehouse, run_date: date) -> dict[str, int]:
    counts = prediction.predict_statuses(warehouse, run_date)
    return {
        "training_rows": counts["training_rows"],
        "scoring_rows": counts["scoring_rows"],
        "daily_status_prediction": counts["serving_listings"],
    }
