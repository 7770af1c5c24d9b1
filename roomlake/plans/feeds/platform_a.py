"""Parse platform A responses: room id lists per map cell, room details and agent profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roomlake.functions.payloads import extract_json_integer
from roomlake.functions.values import decimal_number, parse_integer, map_value
from roomlake.operators.joins import lookup_join, as_of_join
from roomlake.operators.ranking import with_running_total
from roomlake.plans.feeds.responses import (
    ARRIVAL_ORDER,
    parse_successful_responses,
    get_latest_records,
)
from roomlake.schemas import LISTING_A_SCHEMA, STRING, VARIANT, record
from roomlake.vocabulary import FACILITY_COLUMNS

PLATFORM = "A"
DAILY_FETCH_QUOTA = 15_000

# Advert URL components: the page path per building type and the thumbnail size parameters.
SHARE_BASE_URL = "https://a.example/share/"
SHARE_PATHS = {"원룸": "oneroom", "빌라": "villa", "오피스텔": "officetel"}
THUMBNAIL_QUERY = "?w=400&h=300&q=70&a=1"

DETAIL_COLUMNS = [
    name for name in LISTING_A_SCHEMA.names if name not in FACILITY_COLUMNS
]

# Numeric fields are declared as strings because the platform sends a mix of numbers and text.
# Fields whose JSON type or presence matters are declared as variants.
CELL_BODY_SCHEMA = record(items=ArrayType(record(itemId=VARIANT)))
AGENT_BODY_SCHEMA = record(
    userNo=VARIANT, userName=STRING, agentName=STRING, agentRegid=STRING
)
ITEM_ID_BODY_SCHEMA = record(item=record(itemId=VARIANT))
ITEM_PRICE_BODY_SCHEMA = record(
    item=record(
        itemId=VARIANT, status=STRING, price=record(deposit=STRING, rent=STRING)
    )
)
ITEM_BODY_SCHEMA = record(
    item=record(
        itemId=VARIANT,
        status=STRING,
        roomType=STRING,
        serviceType=STRING,
        area=record(전용면적M2=STRING),
        floor=record(floor=STRING),
        price=record(deposit=STRING, rent=STRING),
        manageCost=record(amount=STRING),
        location=record(lat=STRING, lng=STRING),
        roomDirection=STRING,
        jibunAddress=VARIANT,
        addressOrigin=record(localText=STRING),
        title=STRING,
        description=STRING,
        imageThumbnail=STRING,
        updatedAt=STRING,
    ),
    agent=record(agentUserNo=STRING),
)


def list_entries(cell_responses: DataFrame) -> DataFrame:
    """Explode cell responses into one row per list entry with a valid room id."""
    entries = parse_successful_responses(cell_responses, CELL_BODY_SCHEMA).select(
        "ds", "cell", "fetched_at", F.explode("answer.items").alias("entry")
    )
    room_id = _parse_id(F.col("entry.itemId"))
    return entries.select("ds", room_id.alias("room_id"), "cell", "fetched_at").filter(
        F.col("room_id").isNotNull()
    )


def parse_listed_rooms(cell_responses: DataFrame) -> DataFrame:
    """Return the distinct rooms listed each day. Cells overlap, so a room usually appears in several."""
    room_cells = (
        list_entries(cell_responses)
        .groupBy("ds", "room_id", "cell")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    return room_cells.groupBy("ds", "room_id").agg(
        F.count("*").alias("cell_count"),
        F.min("cell").alias("first_cell"),
        F.min("fetched_at").alias("listed_at"),
    )


def listed_ids(cell_responses: DataFrame) -> DataFrame:
    """Return the distinct room ids in one day's cell responses."""
    return list_entries(cell_responses).select("room_id").distinct()


def build_fetch_plan(
    cell_responses: DataFrame, start_date: date, quota: int = DAILY_FETCH_QUOTA
) -> DataFrame:
    """Split one day's room ids, ordered by cell, into daily batches of at most ``quota`` ids."""
    room_ids = (
        list_entries(cell_responses)
        .groupBy("room_id")
        .agg(F.min("cell").alias("first_cell"))
    )
    batch_no = F.expr(f"preceding div {quota:d}").cast("int")
    return with_running_total(room_ids, ["first_cell", "room_id"]).select(
        "room_id",
        (F.col("preceding") + 1).alias("fetch_no"),
        batch_no.alias("batch_no"),
        F.date_add(F.lit(start_date), batch_no).alias("fetch_date"),
    )


def build_agent_directory(agent_responses: DataFrame) -> DataFrame:
    """Return the latest valid profile per agent and fetch date."""
    profiles = parse_successful_responses(agent_responses, AGENT_BODY_SCHEMA).select(
        _parse_id(F.col("answer.userNo")).alias("agent_no"),
        "ds",
        F.col("answer.agentRegid").alias("registration_number"),
        F.col("answer.agentName").alias("agency_name"),
        F.col("answer.userName").alias("agent_name"),
        *ARRIVAL_ORDER,
    )
    return get_latest_records(
        profiles.filter(F.col("agent_no").isNotNull()), ["agent_no", "ds"]
    )


def parse_item_responses(item_responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse responses that describe a room; ``room_id`` comes from the response body, not the request."""
    return (
        parse_successful_responses(item_responses, schema)
        .withColumn("room_id", _parse_id(F.col("answer.item.itemId")))
        .filter(F.col("room_id").isNotNull())
    )


def parse_item_prices(item_responses: DataFrame) -> DataFrame:
    """Extract the status and price from each detail response."""
    item = F.col("answer.item")
    return parse_item_responses(item_responses, ITEM_PRICE_BODY_SCHEMA).select(
        "room_id",
        "response_id",
        "fetched_at",
        item["status"].alias("item_status"),
        parse_integer(item["price"]["deposit"]).alias("deposit"),
        parse_integer(item["price"]["rent"]).alias("rent"),
    )


def parse_open_rooms(item_responses: DataFrame) -> DataFrame:
    """Parse the latest details per room and day into typed columns, then keep only open rooms."""
    item = F.col("answer.item")
    share_path = map_value(item["serviceType"], SHARE_PATHS)
    has_lot_address = item["jibunAddress"].isNotNull()
    columns = {
        "status": item["status"],
        "platform": F.lit(PLATFORM),
        "room_type": item["roomType"],
        "service_type": item["serviceType"],
        "area": decimal_number(item["area"]["전용면적M2"]),
        "floor": item["floor"]["floor"],
        "deposit": parse_integer(item["price"]["deposit"]),
        "rent": parse_integer(item["price"]["rent"]),
        "maintenance_fee": decimal_number(item["manageCost"]["amount"]),
        "latitude": decimal_number(item["location"]["lat"]),
        "longitude": decimal_number(item["location"]["lng"]),
        "direction": item["roomDirection"],
        "address": F.when(
            has_lot_address, item["jibunAddress"].cast("string")
        ).otherwise(item["addressOrigin"]["localText"]),
        "property_link": F.concat(
            F.lit(SHARE_BASE_URL), share_path, F.lit("/"), "room_id"
        ),
        "agent_no": F.col("answer.agent.agentUserNo"),
        "title": item["title"],
        "description": item["description"],
        "image_link": F.concat(item["imageThumbnail"], F.lit(THUMBNAIL_QUERY)),
        "update_at": _parse_local_timestamp(item["updatedAt"]),
    }
    rooms = parse_item_responses(item_responses, ITEM_BODY_SCHEMA).select(
        "ds",
        "room_id",
        *ARRIVAL_ORDER,
        *[column.alias(name) for name, column in columns.items()],
    )
    return (
        get_latest_records(rooms, ["ds", "room_id"])
        .filter(F.col("status") == "open")
        .drop("status")
    )


def build_room_details(
    item_responses: DataFrame, agent_directory: DataFrame
) -> DataFrame:
    """Join open rooms to the profiles from ``build_agent_directory`` as of each room's ``ds``."""
    rooms = as_of_join(
        parse_open_rooms(item_responses), agent_directory, ["agent_no"], "ds"
    )
    return rooms.select("ds", *DETAIL_COLUMNS)


def with_agents(rooms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join open rooms to ``profiles`` (one row per agent) and drop the ``agent_no`` join key."""
    return lookup_join(rooms, profiles.drop("ds"), ["agent_no"]).drop("agent_no")


def count_unknown_service_types(details: DataFrame) -> int:
    """Count rooms that have no property link because their service type is unknown."""
    return details.filter(F.col("property_link").isNull()).count()


def _parse_id(value: Column) -> Column:
    return extract_json_integer(value).cast("string")


def _parse_local_timestamp(text: Column) -> Column:
    is_well_formed = text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))
