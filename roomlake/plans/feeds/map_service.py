"""Parse map service search responses for places near each room."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roomlake.functions.payloads import extract_json_integer
from roomlake.functions.values import whole_number
from roomlake.plans.feeds.responses import ARRIVAL_ORDER, HTTP_OK, with_parsed_body
from roomlake.schemas import STRING, VARIANT, record
from roomlake.vocabulary import FACILITIES

SEARCH_BODY_SCHEMA = record(
    meta=record(total_count=VARIANT), documents=ArrayType(record(distance=STRING))
)


def parse_facilities(place_responses: DataFrame) -> DataFrame:
    """Build facility columns per room and day from the latest valid response in each category.

    The distance comes from the first place in the order returned by the service. Categories
    without a valid response get a count of 0.
    """
    count = F.col("count")
    first_distance = whole_number(F.get("answer.documents", 0)["distance"]).cast(
        "bigint"
    )
    searches = (
        with_parsed_body(place_responses, SEARCH_BODY_SCHEMA)
        .withColumn("count", extract_json_integer(F.col("answer.meta.total_count")))
        .withColumn("distance", F.when(count > 0, first_distance))
    )
    is_valid = (F.col("http_status") == HTTP_OK) & count.isNotNull()
    searches = searches.withColumn(
        "result", F.when(is_valid, F.struct(*ARRIVAL_ORDER, "count", "distance"))
    )
    latest_results = searches.groupBy("ds", "room_id").agg(
        *[
            F.max(
                F.when(F.col("category_code") == facility.code, F.col("result"))
            ).alias(facility.name)
            for facility in FACILITIES
        ]
    )
    columns = []
    for facility in FACILITIES:
        columns.append(
            F.coalesce(f"{facility.name}.count", F.lit(0)).alias(facility.count_column)
        )
        columns.append(
            F.col(f"{facility.name}.distance").alias(facility.distance_column)
        )
    return latest_results.select("ds", "room_id", *columns)
