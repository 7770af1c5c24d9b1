"""Streaming jobs over crawl responses, which may be out of order, duplicated or very late."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.plans.feeds import platform_a
from roomlake.plans.feeds.responses import ARRIVAL_ORDER, HTTP_OK
from roomlake.schemas import BIGINT, BOOLEAN, DATE, STRING, TIMESTAMP_NTZ, record
from roomlake.streaming.job import StreamJob, source
from roomlake.streaming.stores import UpsertTable

HTTP_TOO_MANY_REQUESTS = 429
HEALTH_WINDOW = "10 minutes"
DETAIL_DEADLINE = "4 hours"

_CURRENT_DETAIL_SCHEMA = record(
    room_id=STRING,
    response_id=BIGINT,
    fetched_at=TIMESTAMP_NTZ,
    item_status=STRING,
    deposit=BIGINT,
    rent=BIGINT,
)
_HEALTH_SCHEMA = record(
    source=STRING,
    window_start=TIMESTAMP_NTZ,
    call_count=BIGINT,
    failed_count=BIGINT,
    throttled_count=BIGINT,
)
_DELAY_SCHEMA = record(
    ds=DATE,
    room_id=STRING,
    listed_at=TIMESTAMP_NTZ,
    detail_at=TIMESTAMP_NTZ,
    overdue=BOOLEAN,
)
_CALL_COLUMNS = ("response_id", "ds", "fetched_at", "http_status")
_ROOM_DAY_KEY = ("ds", "room_id")


class CurrentDetails(StreamJob):
    """Tracks each platform A room's latest status and price, with one state row per room."""

    sources = source("a_item_responses")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rooms = UpsertTable(
            self.folder / "rooms", _CURRENT_DETAIL_SCHEMA, ["room_id"]
        )

    def plan(self, item_responses_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct(*ARRIVAL_ORDER, "item_status", "deposit", "rent")
        ).alias("newest")
        rooms_df = (
            platform_a.parse_item_prices(item_responses_df)
            .groupBy("room_id")
            .agg(latest_record)
        )
        return rooms_df.select("room_id", "newest.*")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rooms.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._rooms.read()


class CrawlHealth(StreamJob):
    """Counts total, failed and throttled calls per source and ten-minute window.

    Late responses must always be counted, so there is no watermark and the state store retains
    every response ID.
    """

    sources = source("a_item_responses", *_CALL_COLUMNS) | source(
        "b_room_responses", *_CALL_COLUMNS
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = UpsertTable(
            self.folder / "windows", _HEALTH_SCHEMA, ["source", "window_start"]
        )

    def plan(self, *response_dfs: DataFrame) -> DataFrame:
        tagged_dfs = [
            df.withColumn("source", F.lit(name))
            for name, df in zip(self.sources, response_dfs)
        ]
        status = F.col("http_status")
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .dropDuplicates(["source", "response_id"])
            .groupBy("source", F.window("fetched_at", HEALTH_WINDOW))
            .agg(
                F.count("*").alias("call_count"),
                F.count_if(~status.eqNullSafe(HTTP_OK)).alias("failed_count"),
                F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled_count"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class DetailDelays(StreamJob):
    """Checks whether a room's details were fetched within four hours of its first listing that day.

    A late list response can move the first listing time earlier, and a late detail response can
    clear an overdue flag. Results are therefore never final, which rules out a stream-stream join.
    Instead, the state store holds one row per room and day with the first listing time and the
    detail fetch times, and each micro-batch recomputes the affected rooms.
    """

    sources = source("a_cell_responses") | source("a_item_responses")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._delays = UpsertTable(self.folder / "delays", _DELAY_SCHEMA, _ROOM_DAY_KEY)

    def plan(
        self, cell_responses_df: DataFrame, item_responses_df: DataFrame
    ) -> DataFrame:
        listings_df = platform_a.list_entries(cell_responses_df)
        details_df = platform_a.parse_item_responses(
            item_responses_df, platform_a.ITEM_ID_BODY_SCHEMA
        )
        within_deadline = (
            f"at -> at BETWEEN listed_at AND listed_at + INTERVAL {DETAIL_DEADLINE}"
        )
        return (
            listings_df.selectExpr(*_ROOM_DAY_KEY, "fetched_at AS listed_at")
            .unionByName(
                details_df.select(*_ROOM_DAY_KEY, "fetched_at"),
                allowMissingColumns=True,
            )
            .groupBy(*_ROOM_DAY_KEY)
            .agg(
                F.min("listed_at").alias("listed_at"),
                F.collect_set("fetched_at").alias("times"),
            )
            .withColumn(
                "detail_at", F.expr(f"array_min(filter(times, {within_deadline}))")
            )
            .withColumn("overdue", F.isnull("detail_at"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._delays.upsert(batch_df.filter(F.col("listed_at").isNotNull()), batch_id)

    def result(self) -> DataFrame:
        return self._delays.read()
