"""Parse platform B responses: paginated room lists with display strings, and two lookups per room."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roomlake.functions.prices import korean_amount
from roomlake.functions.values import (
    regexp_extract_or_null,
    decimal_number,
    parse_integer,
)
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.operators.rows import evaluate_once
from roomlake.plans.feeds.responses import (
    ARRIVAL_ORDER,
    parse_successful_responses,
    get_latest_records,
)
from roomlake.schemas import STRING, record
from roomlake.session import materialize

PLATFORM = "B"
ROOM_BASE_URL = "https://b.example/room/"

CRAWL_KEY = ("ds", "crawl_id")
ENTRY_KEY = (*CRAWL_KEY, "page_no", "entry_no")

_ENTRY_SCHEMA = record(
    id=STRING,
    roomTypeName=STRING,
    roomTitle=STRING,
    priceTitle=STRING,
    roomDesc=STRING,
    randomLocation=record(lat=STRING, lng=STRING),
    imgUrlList=ArrayType(STRING),
)
PAGE_BODY_SCHEMA = record(result=record(roomList=ArrayType(_ENTRY_SCHEMA)))
LOOKUP_BODY_SCHEMA = record(
    address=STRING,
    agent=record(name=STRING, facename=STRING, reg_id=STRING),
    room=record(direction_str=STRING),
)


def parse_page_entries(
    page_responses: DataFrame, first_page: int = 1, last_page: int | None = None
) -> DataFrame:
    """Parse each crawl's entries up to its first missing or empty page.

    Each row has the typed columns, the raw ``entry`` and, if invalid, a rejection ``reason``.
    """
    in_range = F.col("page_no") >= first_page
    if last_page is not None:
        in_range &= F.col("page_no") <= last_page
    pages = _get_latest_pages(page_responses.filter(in_range))
    pages = lookup_join(pages, _find_stop_pages(pages, first_page), CRAWL_KEY)
    return _parse_entries(pages.filter(F.col("page_no") < F.col("stop_page")))


def get_valid_rooms(entries: DataFrame) -> DataFrame:
    """Return valid entries as typed room rows, without deduplicating them."""
    return entries.filter(F.col("reason").isNull()).drop("reason", "entry")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return invalid entries as JSON, each with its first validation failure."""
    rejected = entries.filter(F.col("reason").isNotNull())
    return rejected.select(
        *ENTRY_KEY, "room_id", "reason", F.to_json("entry").alias("entry")
    )


def with_lookups(rooms: DataFrame, room_responses: DataFrame) -> DataFrame:
    """Enrich rooms with the address, agent and direction from same-day lookups, or nulls if missing."""
    kind, body = F.col("kind"), F.col("answer")
    is_valid = ((kind == "near") & body["address"].isNotNull()) | (
        (kind == "detail") & body["room"].isNotNull()
    )

    def latest_body(lookup_kind: str) -> Column:
        return F.max_by(
            body, F.when(kind == lookup_kind, F.struct(*ARRIVAL_ORDER))
        ).alias(lookup_kind)

    lookups = (
        parse_successful_responses(room_responses, LOOKUP_BODY_SCHEMA)
        .filter(is_valid)
        .groupBy("ds", "room_id")
        .agg(latest_body("near"), latest_body("detail"))
        .select(
            "ds",
            "room_id",
            "near.address",
            F.col("detail.agent.reg_id").alias("registration_number"),
            F.col("detail.agent.name").alias("agency_name"),
            F.col("detail.agent.facename").alias("agent_name"),
            F.col("detail.room.direction_str").alias("direction"),
        )
    )
    enriched = lookup_join(rooms, never_broadcast(lookups), ["ds", "room_id"])
    return enriched.withColumn("platform", F.lit(PLATFORM))


def crawl_completeness(page_responses: DataFrame) -> DataFrame:
    """Report each crawl's stop page, stop reason and entry counts before and after that page."""
    page_no = F.col("page_no")
    stop_page = F.col("stop_page")
    latest_pages = _get_latest_pages(page_responses)
    requested_pages = page_responses.select(*CRAWL_KEY, "page_no").distinct()
    pages = requested_pages.join(latest_pages, [*CRAWL_KEY, "page_no"], "left")
    pages = materialize(lookup_join(pages, _find_stop_pages(pages, 1), CRAWL_KEY))

    was_read = (page_no >= 1) & (page_no < stop_page)
    entry_count = F.array_size("entries")
    outcome = F.when(entry_count.isNull(), "failed").otherwise("complete")
    crawls = pages.groupBy(*CRAWL_KEY, "stop_page").agg(
        F.coalesce(
            F.max(F.when(page_no == stop_page, outcome)), F.lit("missing")
        ).alias("ending"),
        F.sum(F.when(was_read, entry_count)).alias("entries_read"),
        F.sum(F.when(page_no > stop_page, entry_count)).alias("entries_ignored"),
    )
    rejection_counts = (
        _parse_entries(pages.filter(was_read))
        .groupBy(*CRAWL_KEY)
        .agg(F.count("reason").alias("entries_rejected"))
    )
    count_columns = ["entries_read", "entries_rejected", "entries_ignored"]
    report = crawls.join(rejection_counts, list(CRAWL_KEY), "left").fillna(
        0, count_columns
    )
    return report.select(*CRAWL_KEY, "stop_page", "ending", *count_columns)


def _get_latest_pages(page_responses: DataFrame) -> DataFrame:
    """Return the latest valid room list per crawl and page."""
    pages = parse_successful_responses(page_responses, PAGE_BODY_SCHEMA).select(
        *CRAWL_KEY,
        "page_no",
        F.col("answer.result.roomList").alias("entries"),
        *ARRIVAL_ORDER,
    )
    return materialize(
        get_latest_records(
            pages.filter(F.col("entries").isNotNull()), [*CRAWL_KEY, "page_no"]
        )
    )


def _find_stop_pages(pages: DataFrame, first_page: int) -> DataFrame:
    """Find each crawl's first missing or empty page.

    It is either ``first_page`` or the page after a non-empty one, so two aggregations find it
    without sorting a whole crawl in a single task.
    """
    page_no = F.col("page_no").cast("bigint")

    def page_marker(page_number: Column, has_entries: bool) -> Column:
        return F.struct(page_number.alias("number"), F.lit(has_entries).alias("filled"))

    start_marker = page_marker(F.lit(first_page).cast("bigint"), False)
    markers = F.when(
        (F.array_size("entries") > 0) & (page_no >= first_page),
        F.array(
            start_marker, page_marker(page_no, True), page_marker(page_no + 1, False)
        ),
    ).otherwise(F.array(start_marker))
    return (
        pages.select(*CRAWL_KEY, F.inline(markers))
        .groupBy(*CRAWL_KEY, "number")
        .agg(F.bool_or("filled").alias("filled"))
        .filter(~F.col("filled"))
        .groupBy(*CRAWL_KEY)
        .agg(F.min("number").cast("int").alias("stop_page"))
    )


def _parse_entries(pages: DataFrame) -> DataFrame:
    """Parse entries with prices like '1억2000/50' and descriptions like '3층, 19.8m², 관리비 7만'."""
    entry = F.col("entry")
    entries = pages.select(
        *CRAWL_KEY, "page_no", F.posexplode("entries").alias("place", "entry")
    )
    entries = evaluate_once(
        entries,
        price=F.split(entry["priceTitle"], "/"),
        facts=F.split(entry["roomDesc"], ","),
    )
    deposit, rent = (F.trim(F.get("price", index)) for index in range(2))
    floor, area, fee = (F.trim(F.get("facts", index)) for index in range(3))
    parsed = entries.select(
        *CRAWL_KEY,
        "page_no",
        (F.col("place") + 1).alias("entry_no"),
        entry["id"].alias("room_id"),
        entry["roomTypeName"].alias("service_type"),
        entry["roomTitle"].alias("title"),
        floor.alias("floor"),
        decimal_number(F.replace(area, F.lit("m²"))).alias("area"),
        korean_amount(deposit).alias("deposit"),
        parse_integer(rent).alias("rent"),
        F.when(
            fee.isNotNull(),
            F.coalesce(regexp_extract_or_null(fee, "([0-9]+)"), F.lit("0")),
        )
        .cast("float")
        .alias("maintenance_fee"),
        decimal_number(entry["randomLocation"]["lat"]).alias("latitude"),
        decimal_number(entry["randomLocation"]["lng"]).alias("longitude"),
        F.concat(F.lit(ROOM_BASE_URL), entry["id"]).alias("property_link"),
        F.get(entry["imgUrlList"], 0).alias("image_link"),
        "entry",
    )
    reason = (
        F.when(F.isnull("room_id"), "no_id")
        .when(F.isnull("latitude") | F.isnull("longitude"), "no_position")
        .when(F.isnull("rent"), "unreadable_price")
        .when(F.isnull("maintenance_fee"), "incomplete_description")
        .when(F.isnull("area"), "unreadable_area")
    )
    return parsed.withColumn("reason", reason)
