"""Domain constants for the Seoul room rental market: terms, codes and limits."""

from typing import NamedTuple

# Seoul's 25 districts, in the order they are matched against an address.
DISTRICTS = (
    "강남구",
    "강동구",
    "강북구",
    "강서구",
    "관악구",
    "광진구",
    "구로구",
    "금천구",
    "노원구",
    "도봉구",
    "동대문구",
    "동작구",
    "마포구",
    "서대문구",
    "서초구",
    "성동구",
    "성북구",
    "송파구",
    "양천구",
    "영등포구",
    "용산구",
    "은평구",
    "종로구",
    "중구",
    "중랑구",
)
OTHER_DISTRICT = "기타"

# Placeholder for a rolled-up dimension in a report.
ALL = "all"

# Maps platform A's compass codes to the Korean terms used in the merged table.
DIRECTION_WORDS = {
    "N": "북",
    "S": "남",
    "E": "동",
    "W": "서",
    "SE": "남동",
    "SW": "남서",
    "NE": "북동",
    "NW": "북서",
}

# Floor levels: low, middle, high, rooftop and semi-basement.
FLOOR_LEVELS = ("저", "중", "고", "옥탑", "반지하")
LOW, MIDDLE, HIGH, ROOFTOP, BASEMENT = FLOOR_LEVELS

# Status values for labels and predictions.
CLOSED = 0
UNCLOSED = 1


class Facility(NamedTuple):
    """A type of nearby facility, with its name, map category code and search radius in metres."""

    name: str
    code: str
    radius: int

    @property
    def count_column(self) -> str:
        return f"{self.name}_count"

    @property
    def distance_column(self) -> str:
        return f"nearest_{self.name}_distance"


FACILITIES = (
    Facility("market", "MT1", 1712),
    Facility("store", "CS2", 629),
    Facility("subway", "SW8", 1058),
    Facility("restaurant", "FD6", 500),
    Facility("cafe", "CE7", 987),
    Facility("hospital", "HP8", 946),
)
FACILITY_BY_NAME = {facility.name: facility for facility in FACILITIES}
FACILITY_COUNT_COLUMNS = tuple(facility.count_column for facility in FACILITIES)
FACILITY_COLUMNS = tuple(
    column
    for facility in FACILITIES
    for column in (facility.count_column, facility.distance_column)
)
