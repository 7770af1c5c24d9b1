"""End-to-end tests of a daily run on the sample tables, interrupted and resumed twice."""

from functools import partial

import pytest

from roomlake.jobs import (
    daily,
    listings,
    platform_a,
    platform_b,
    prediction,
    registry,
    reports,
)
from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.dashboards.tables import AGENT_TABLES, LISTING_TABLES
from roomlake.session import run_concurrently
from roomlake.sources.csv_files import REGISTRY_HEADERS
from roomlake.sources.inputs import LAST_STORED_DAY
from tests.support import (
    SQL_DEFINITIONS,
    RUN_DATE,
    assert_same_rows,
    database,
    day,
    inject_failure,
    id_list_response,
    collect_sorted_rows,
)

DASHBOARD_TABLES = [*LISTING_TABLES, *AGENT_TABLES]


@pytest.fixture(scope="module")
def download(sample_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("download") / "agents.csv"
    columns = ", ".join(
        f"{name} AS {header}" for header, name in REGISTRY_HEADERS.items()
    )
    with database(sample_dir) as connection:
        registry_pdf = connection.sql(f"SELECT {columns} FROM agent_registry").df()
    registry_pdf.to_csv(path, index=False, encoding="euc_kr")
    return str(path)


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir, download):
    warehouse = Warehouse(spark, sample_dir)

    def run_with_failing_jobs(*jobs):
        with pytest.MonkeyPatch.context() as patch:
            for module, name in jobs:
                inject_failure(patch, module, name)
            daily.run_day(warehouse, RUN_DATE, download)

    with pytest.raises(InterruptedError):
        run_with_failing_jobs((platform_b, "ingest_snapshot"))
    assert not warehouse.table("merged_listings").exists()

    completed_jobs = [(registry, "refresh_agents"), (platform_a, "DailySync")]
    with pytest.raises(InterruptedError):
        run_with_failing_jobs(*completed_jobs, (prediction, "score_listings"))
    run_with_failing_jobs(
        *completed_jobs, (listings, "merge_platforms"), (prediction, "train_model")
    )
    return warehouse


@pytest.fixture(scope="module")
def expected(sample_dir):
    """Yield a function that evaluates a SQL definition against upstream stage outputs."""
    upstream_stages = ("sync_labels_a", "sync_listings_a", "ingest_snapshot_b")
    with database(sample_dir) as connection:
        for name in upstream_stages:
            connection.sql(f"CREATE TABLE {name} AS {SQL_DEFINITIONS.statement(name)}")
        connection.sql(
            """CREATE TABLE labels AS FROM closed_status UNION ALL FROM sync_labels_a;
               CREATE TABLE snapshots AS FROM b_snapshots UNION ALL FROM ingest_snapshot_b;
               CREATE OR REPLACE VIEW closed_status AS FROM labels;
               CREATE OR REPLACE VIEW b_snapshots AS FROM snapshots;
               CREATE OR REPLACE VIEW a_listings AS FROM sync_listings_a"""
        )

        def fetch_rows(name):
            if name in upstream_stages:
                return connection.table(name).fetchall()
            statement = SQL_DEFINITIONS.statement(name).replace(
                str(LAST_STORED_DAY), str(RUN_DATE)
            )
            return connection.sql(statement).fetchall()

        yield fetch_rows


def test_rerun_reports_row_counts_for_all_outputs(warehouse, download, expected):
    definition_names = {
        "refresh_agent_registry": "typed_agents",
        "daily_status_prediction": "publish_serving_listings",
    }
    counts = collect_sorted_rows(daily.run_day(warehouse, RUN_DATE, download))
    assert len(counts) == 17
    for name, ds, count in counts:
        assert (ds, count) == (
            RUN_DATE,
            len(expected(definition_names.get(name, name))),
        ), name


def test_labels_and_accuracy_are_appended_once(warehouse, expected):
    appended_df = warehouse.labels().filter(f"ds = '{RUN_DATE}'")
    assert_same_rows(
        appended_df.collect(), expected("sync_labels_a") + expected("label_closed_b")
    )
    [(logged_date, accuracy)] = collect_sorted_rows(
        warehouse.by_day("model_accuracy").read(prediction.ACCURACY_SCHEMA)
    )
    assert logged_date == RUN_DATE and 0.6 < accuracy < 0.92


@pytest.mark.parametrize("name", [*DASHBOARD_TABLES, "training_rows", "scoring_rows"])
def test_stored_tables_are_derived_from_synced_listings(warehouse, expected, name):
    assert_same_rows(warehouse.table(name).read().collect(), expected(name))


def test_prediction_only_updates_status_of_scored_rooms(warehouse, expected):
    serving_rows = listings.serving_listings(warehouse).collect()
    assert_same_rows(
        [(*row[:-1], None) for row in serving_rows],
        expected("publish_serving_listings"),
    )
    status_by_room = {
        row.room_id: row.status for row in serving_rows if row.status is not None
    }
    assert set(status_by_room) == {row[0] for row in expected("scoring_rows")}
    assert set(status_by_room.values()) == {0, 1}


def test_completed_stage_reruns_only_after_run_date_is_reopened(warehouse_of):
    warehouse = warehouse_of()
    assert warehouse.once(RUN_DATE, "stage", lambda: {"rows": 1}) == {"rows": 1}
    assert warehouse.once(RUN_DATE, "stage", lambda: {"rows": 2}) == {"rows": 1}
    warehouse.reopen(RUN_DATE)
    assert warehouse.once(RUN_DATE, "stage", lambda: {"rows": 3}) == {"rows": 3}


@pytest.mark.parametrize("is_past", [False, True])
def test_only_latest_run_date_trains_without_waiting_for_listings(
    spark, warehouse_of, monkeypatch, is_past
):
    warehouse = warehouse_of(a_cell_responses=[id_list_response(1)])
    trained_dates = []
    if is_past:
        warehouse.by_day("a_listings")[day(21)].replace(warehouse.listings_a())

    def fake_train_model(_, run_date):
        trained_dates.append(run_date)
        return spark.range(1)

    monkeypatch.setattr(registry, "refresh_agents", lambda *_: spark.range(1))
    monkeypatch.setattr(prediction, "train_model", fake_train_model)
    inject_failure(monkeypatch, platform_a.DailySync, "update_listings")
    inject_failure(monkeypatch, platform_b, "ingest_snapshot")
    for _ in range(2):
        with pytest.raises(InterruptedError):
            daily.run_day(warehouse, RUN_DATE, "unused")
    assert trained_dates == ([] if is_past else [RUN_DATE])


def test_reports_read_stored_tables(warehouse, expected):
    names = [name for name in reports.REPORTS if name != "tune_status_forest"]
    builders = [partial(reports.build_report, warehouse, name) for name in names]
    reports_using_b_labels = {"latest_labels", "contradicted_labels"}
    for name, report in zip(names, run_concurrently(warehouse.spark, builders)):
        rows = report.collect()
        assert rows, name
        if name in SQL_DEFINITIONS and name not in reports_using_b_labels:
            assert_same_rows(rows, expected(name))
