"""Test streaming jobs with out-of-order data, days split across micro-batches, and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roomlake.schemas import BIGINT, INPUT_SCHEMAS, record
from roomlake.sources.paths import StoragePath
from roomlake.sources.tables import Table
from roomlake.streaming.responses import CrawlHealth, CurrentDetails, DetailDelays
from roomlake.streaming.search_alerts import SearchAlerts
from roomlake.streaming.snapshots import ClosedRooms, PriceDrops
from roomlake.streaming.stores import UpsertTable
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    before_each_action,
    day,
    inject_failure,
    listing,
    response,
    collect_sorted_rows,
    fetch_sql_rows,
)

NUM_BATCHES = 4


class StreamingJobHarness:
    """Manage a landing directory and recreate the job from its checkpoint for each run."""

    def __init__(self, spark, folder, kind):
        self.folder = folder
        self.job = lambda: kind(spark, str(folder / "job"))
        for source in kind.sources:
            (folder / source).mkdir()

    def land(self, source, rows):
        file_index = len(list((self.folder / source).iterdir()))
        table = create_arrow_table(INPUT_SCHEMAS[source], rows)
        pq.write_table(table, self.folder / source / f"{file_index}.parquet")

    def run(self, job=None):
        (job or self.job()).start(str(self.folder)).awaitTermination()

    def crash_after_writing(self):
        job = self.job()
        write_batch = job.write_batch

        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        job.write_batch = write_and_crash
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.run(job)

    def crash_while_writing(self):
        with pytest.MonkeyPatch.context() as patch:
            inject_failure(patch, Table, "replace")
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.run()


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (CurrentDetails, "stream_current_details_a"),
        (DetailDelays, "stream_detail_delays_a"),
        (CrawlHealth, "stream_crawl_health"),
        (ClosedRooms, "stream_closed_rooms_b"),
        (PriceDrops, "stream_price_drops_b"),
        (SearchAlerts, "stream_search_alerts"),
    ],
)
def test_result_matches_sql_despite_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, kind, definition
):
    harness = StreamingJobHarness(spark, tmp_path, kind)
    rows_by_source = {}
    for source in kind.sources:
        rows_by_source[source] = pq.read_table(
            f"{awkward_dir}/{source}.parquet"
        ).to_pylist()
        random.Random(5).shuffle(rows_by_source[source])
    rows_by_source.get("b_snapshots", []).sort(key=lambda row: row["ds"])

    for batch_index in range(NUM_BATCHES):
        for source, rows in rows_by_source.items():
            start, end = (
                len(rows) * n // NUM_BATCHES for n in (batch_index, batch_index + 1)
            )
            harness.land(source, rows[start:end])
        if batch_index == 1:
            harness.crash_while_writing()
        if batch_index == 2:
            harness.crash_after_writing()
        else:
            harness.run()
    harness.job().finish()
    assert_same_rows(
        harness.job().result().collect(), fetch_sql_rows(awkward_dir, definition)
    )


def test_emits_no_events_for_incomplete_day(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ClosedRooms)
    first_day_rows = [listing(room_id, ds=day(1)) for room_id in ("gone", "late")]
    harness.land(
        "b_snapshots", first_day_rows + [listing("stays", ds=day(n)) for n in (1, 2, 4)]
    )
    harness.run()
    assert harness.job().result().count() == 0

    harness.land("b_snapshots", [listing("late", ds=day(4))])
    harness.run()
    for _ in range(2):
        harness.job().finish()
    harness.land("b_snapshots", [listing("stays", ds=day(5))])
    harness.run()
    assert collect_sorted_rows(harness.job().result()) == [("gone", day(1), day(4), 50)]


def test_crawl_health_counts_arbitrarily_late_responses(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CrawlHealth)
    for minutes in ([0, 600], [700_000], [5]):
        harness.land(
            "a_item_responses", [response("", minute=minute) for minute in minutes]
        )
        harness.run()
    assert collect_sorted_rows(harness.job().result(), "call_count") == [1, 1, 2]


def test_upserts_are_compacted_and_idempotent(spark, tmp_path):
    table = UpsertTable(
        StoragePath(spark, tmp_path), record(id=BIGINT, by=BIGINT), ["id"], 2
    )
    for batch_id in (0, 1, 2, 2, 3, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id}L AS by"
        )
        table.upsert(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert not any("batch=0000000001" in path for path in table.read().inputFiles())


def test_upsert_directory_listings_do_not_grow_with_batch_id(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(StoragePath(spark, tmp_path), record(id=BIGINT), ["id"])
    listed_paths = []
    monkeypatch.setattr(
        StoragePath, "names", lambda path, *_: listed_paths.append(path.uri) or []
    )
    for low_batch_id, high_batch_id in ((20, 20_000), (23, 24 * 1001 - 1)):
        call_counts = []
        for batch_id in (low_batch_id, high_batch_id):
            listed_paths.clear()
            table.upsert(spark.range(1), batch_id)
            call_counts.append(len(listed_paths))
        assert (
            call_counts[0] == call_counts[1] <= 24 and str(tmp_path) not in listed_paths
        )


@pytest.mark.parametrize("kind", [PriceDrops, SearchAlerts])
def test_incremental_run_does_not_rescan_history(spark, tmp_path, kind):
    harness = StreamingJobHarness(spark, tmp_path, kind)
    input_files = []
    for days in ((1, 2, 3), (4,)):
        rooms = [
            listing(str(n), ds=day(d), rent=90 - d) for d in days for n in range(d)
        ]
        harness.land("b_snapshots", rooms)
        input_files.clear()
        with before_each_action(lambda df: input_files.extend(df.inputFiles())):
            harness.run()
    assert any("days/ds=2024-08-03" in path for path in input_files)
    assert not [
        path
        for path in input_files
        if "announcements" in path or "days/ds=2024-08-01" in path
    ]
