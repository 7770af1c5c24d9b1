"""Declared schemas of the input tables and the tables maintained by the jobs.

Money is in units of 10,000 won, area in square metres and distance in metres. Timestamps are local
time without a time zone, and ``ds`` is the row's run date.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from roomlake.vocabulary import (
    FACILITY_BY_NAME,
    FACILITY_COLUMNS,
    FACILITY_COUNT_COLUMNS,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
VARIANT = VariantType()


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_AGENT_FIELDS = dict(registration_number=STRING, agency_name=STRING, agent_name=STRING)
_ROOM_FIELDS = dict(
    floor=STRING, area=FLOAT, deposit=BIGINT, rent=BIGINT, maintenance_fee=FLOAT
)
_FACILITY_FIELDS_A = dict.fromkeys(FACILITY_COLUMNS, BIGINT)
_FACILITY_FIELDS_B = {
    column: BIGINT
    for name in ("subway", "store", "cafe", "market", "restaurant", "hospital")
    for column in (
        FACILITY_BY_NAME[name].count_column,
        FACILITY_BY_NAME[name].distance_column,
    )
}

LISTING_A_SCHEMA = record(
    room_id=STRING,
    platform=STRING,
    room_type=STRING,
    service_type=STRING,
    area=FLOAT,
    floor=STRING,
    deposit=BIGINT,
    rent=BIGINT,
    maintenance_fee=FLOAT,
    latitude=FLOAT,
    longitude=FLOAT,
    direction=STRING,
    address=STRING,
    property_link=STRING,
    **_AGENT_FIELDS,
    **_FACILITY_FIELDS_A,
    title=STRING,
    description=STRING,
    image_link=STRING,
    update_at=TIMESTAMP_NTZ,
)

LISTING_B_SCHEMA = record(
    room_id=STRING,
    platform=STRING,
    service_type=STRING,
    title=STRING,
    **_ROOM_FIELDS,
    address=STRING,
    latitude=FLOAT,
    longitude=FLOAT,
    property_link=STRING,
    **_AGENT_FIELDS,
    **_FACILITY_FIELDS_B,
    image_link=STRING,
    direction=STRING,
)
SNAPSHOT_B = StructType([*LISTING_B_SCHEMA, StructField("ds", DATE)])

MERGED_LISTING_SCHEMA = record(
    room_id=STRING,
    platform=STRING,
    service_type=STRING,
    title=STRING,
    **_ROOM_FIELDS,
    address=STRING,
    latitude=FLOAT,
    longitude=FLOAT,
    direction=STRING,
    **_AGENT_FIELDS,
    **_FACILITY_FIELDS_B,
    property_link=STRING,
    image_link=STRING,
)
SERVED_LISTING_SCHEMA = StructType(
    [*MERGED_LISTING_SCHEMA, StructField("status", SMALLINT)]
)

LABEL_SCHEMA = record(
    room_id=STRING,
    **_ROOM_FIELDS,
    address=STRING,
    direction=STRING,
    **dict.fromkeys(FACILITY_COUNT_COLUMNS, BIGINT),
    status=SMALLINT,
    ds=DATE,
)

TRAINING_ROW_SCHEMA = record(
    room_id=STRING,
    floor_level=STRING,
    area=FLOAT,
    deposit=BIGINT,
    rent=BIGINT,
    maintenance_fee=FLOAT,
    district=STRING,
    direction=STRING,
    facility_count=SMALLINT,
    status=SMALLINT,
)

AGENT_SCHEMA = record(
    registration_number=STRING,
    agent_name=STRING,
    agent_code=INT,
    position_code=INT,
    certificate_number=STRING,
)

RAW_REGISTRY_SCHEMA = record(
    **dict.fromkeys(AGENT_SCHEMA.names, STRING),
    office_name=STRING,
    office_district=STRING,
    agent_kind=STRING,
    certified_on=STRING,
)

PLACE_SCHEMA = record(
    place_id=BIGINT,
    category_code=STRING,
    place_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

SEARCH_REQUEST_SCHEMA = record(
    request_id=BIGINT,
    visitor_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    neighbourhood=STRING,
    max_deposit=BIGINT,
    max_rent=BIGINT,
    facilities=ArrayType(STRING),
    exclude_rooftop=BOOLEAN,
    exclude_basement=BOOLEAN,
)


def _response_schema(**request_fields: DataType) -> StructType:
    return record(
        response_id=BIGINT,
        ds=DATE,
        **request_fields,
        fetched_at=TIMESTAMP_NTZ,
        http_status=INT,
        body=STRING,
    )


INPUT_SCHEMAS = {
    "a_listings": LISTING_A_SCHEMA,
    "b_snapshots": SNAPSHOT_B,
    "a_cell_responses": _response_schema(cell=STRING),
    "a_item_responses": _response_schema(room_id=STRING),
    "a_agent_responses": _response_schema(agent_no=STRING),
    "b_page_responses": _response_schema(crawl_id=BIGINT, page_no=INT),
    "b_room_responses": _response_schema(room_id=STRING, kind=STRING),
    "place_responses": _response_schema(room_id=STRING, category_code=STRING),
    "places": PLACE_SCHEMA,
    "agent_registry": RAW_REGISTRY_SCHEMA,
    "closed_status": LABEL_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
}
