"""Standardize free-text addresses into city, district, neighbourhood and lot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import composed_hangul
from roomlake.functions.geo import geohash, has_valid_coordinates
from roomlake.functions.values import map_value
from roomlake.operators.joins import lookup_join
from roomlake.operators.rows import evaluate_once
from roomlake.session import materialize

# Maps short names to official names for the capital and the metropolitan cities.
OFFICIAL_CITY_NAMES = {
    "서울": "서울특별시",
    "부산": "부산광역시",
    "대구": "대구광역시",
    "인천": "인천광역시",
    "광주": "광주광역시",
    "대전": "대전광역시",
    "울산": "울산광역시",
}

# A missing component is imputed only if at least this fraction of the adverts that have it agree.
MIN_MAJORITY_RATIO = 0.8
_NEIGHBOUR_GEOHASH_PRECISION = 7

# Capture groups, all optional: province, city, district, neighbourhood, forest lot prefix, lot, sub-lot.
_LOT_ADDRESS_PATTERN = (
    r"\A(?:([가-힣]+도) )?"
    rf"(?:([가-힣]+시|{'|'.join(OFFICIAL_CITY_NAMES)}) )?"
    r"(?:([가-힣]+[구군]) )?"
    r"(?:([가-힣]+(?:[0-9]+[동가]|[동읍면리]))(?![가-힣]) ?"
    r"(?:(산)? ?0*([0-9]+)(?: ?- ?0*([1-9][0-9]*))?)?)?"
)
_REGION_COLUMNS = ("city", "district", "neighbourhood")


def standard_addresses(adverts: DataFrame) -> DataFrame:
    """Return standardized address components, one row per advertised room and raw address.

    Remarks, building names and directions after the lot are dropped. Missing components are
    imputed from other adverts, and ``resolved_by`` records the method:

    * 'text': the raw address already includes the city and neighbourhood.
    * 'neighbourhood': city and district come from adverts in the same neighbourhood.
    * 'position': all three come from adverts in the same geohash cell (about 150 m).
    * 'unresolved': neither lookup matched, so only the parsed components are returned.

    The lot is never imputed.
    """
    cell = F.when(has_valid_coordinates(), geohash(_NEIGHBOUR_GEOHASH_PRECISION))
    raw_addresses = adverts.groupBy("platform", "room_id", "address").agg(
        F.min(cell).alias("cell")
    )
    parsed = materialize(
        evaluate_once(raw_addresses, text=_normalize_address_text(F.col("address")))
        .withColumns(_parts())
        .drop("text")
    )
    is_complete = F.col("city").isNotNull() & F.col("neighbourhood").isNotNull()
    complete = parsed.filter(is_complete)

    incomplete = parsed.filter(~is_complete)
    incomplete = lookup_join(
        incomplete,
        _majority_region(complete, "neighbourhood", "named"),
        ["neighbourhood"],
    )
    incomplete = lookup_join(
        incomplete, _majority_region(complete, "cell", "nearby"), ["cell"]
    )
    name_matches = _is_consistent_with("named")
    position_matches = _is_consistent_with("nearby")
    region = F.when(name_matches, F.col("named")).when(
        position_matches, F.col("nearby")
    )
    resolved_by = (
        F.when(name_matches, "neighbourhood")
        .when(position_matches, "position")
        .otherwise("unresolved")
    )
    imputed = incomplete.withColumns(
        {
            "resolved_by": resolved_by,
            **{
                column: F.coalesce(column, region[column]) for column in _REGION_COLUMNS
            },
        }
    ).drop("named", "nearby")

    standard_address = F.nullif(F.concat_ws(" ", *_REGION_COLUMNS, "lot"), F.lit(""))
    resolved = complete.withColumn("resolved_by", F.lit("text")).unionByName(imputed)
    return resolved.select(
        "platform",
        "room_id",
        "address",
        *_REGION_COLUMNS,
        "lot",
        standard_address.alias("standard_address"),
        "resolved_by",
    )


def _normalize_address_text(address: Column) -> Column:
    """Compose Hangul, convert digits to ASCII, strip parenthesized text and end each word with one space."""
    text = F.translate(
        composed_hangul(address), "０１２３４５６７８９－（）", "0123456789-()"
    )
    normalized = F.regexp_replace(
        F.regexp_replace(text, r"\([^()]*\)", " "), r"(?U)[\s,]+", " "
    )
    return F.concat(F.trim(normalized), F.lit(" "))


def _parts() -> dict[str, Column]:
    province, city, district, neighbourhood, forest_prefix, lot, sub_lot = (
        F.nullif(F.regexp_extract("text", _LOT_ADDRESS_PATTERN, group), F.lit(""))
        for group in range(1, 8)
    )
    official_city = F.when(
        province.isNull(),
        map_value(F.regexp_replace(city, r"시\z", ""), OFFICIAL_CITY_NAMES),
    )
    lot_number = F.concat_ws("-", F.concat_ws("", forest_prefix, lot), sub_lot)
    return {
        "city": F.coalesce(
            official_city, F.nullif(F.concat_ws(" ", province, city), F.lit(""))
        ),
        "district": district,
        "neighbourhood": neighbourhood,
        "lot": F.nullif(lot_number, F.lit("")),
    }


def _majority_region(
    complete_addresses: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Return the most frequent region per key, if its share reaches ``MIN_MAJORITY_RATIO``."""
    return (
        complete_addresses.filter(F.col(key).isNotNull())
        .groupBy(key, F.struct(*_REGION_COLUMNS).alias(output_column))
        .count()
        .groupBy(key)
        .agg(
            F.max_by(output_column, "count").alias(output_column),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter(F.col("share") >= MIN_MAJORITY_RATIO)
        .drop("share")
    )


def _is_consistent_with(candidate_column: str) -> Column:
    """Check that the candidate region is non-null and matches every parsed region component."""
    is_consistent = F.col(candidate_column).isNotNull()
    for column in _REGION_COLUMNS:
        is_consistent &= F.isnull(column) | F.col(column).eqNullSafe(
            F.col(candidate_column)[column]
        )
    return is_consistent
