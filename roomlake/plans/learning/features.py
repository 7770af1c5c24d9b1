"""Feature engineering shared by training (labelled rooms) and scoring (served listings)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.floors import floor_level, is_unreadable_floor
from roomlake.functions.values import map_value
from roomlake.operators.rows import evaluate_once, nan_to_null
from roomlake.plans.dashboards.tables import filter_with_district
from roomlake.schemas import TRAINING_ROW_SCHEMA
from roomlake.vocabulary import (
    CLOSED,
    DISTRICTS,
    FACILITY_COUNT_COLUMNS,
    FLOOR_LEVELS,
    UNCLOSED,
)

MEASURES = ("area", "deposit", "rent", "maintenance_fee")
NUMERIC_FEATURES = (*MEASURES, "facility_count")
SCORING_COLUMNS = tuple(name for name in TRAINING_ROW_SCHEMA.names if name != "status")

# The directions to one-hot encode. Labels store a direction only for unclosed rooms, as a raw
# code; mapping those codes to these names would cause target leakage.
ONE_HOT_DIRECTIONS = ("동", "서", "남", "북", "동북", "동남", "서북", "서남")


def with_floor_level(rooms: DataFrame, *, strict: bool) -> DataFrame:
    """Parse ``floor`` into ``floor_level`` and drop rooms whose level cannot be determined."""
    parsed_df = evaluate_once(
        rooms, floor_level=floor_level(F.col("floor"), strict=strict)
    )
    return parsed_df.filter(F.col("floor_level").isNotNull())


def training_rows(labels: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build training rows from the valid labels, passing through any ``extra_columns``."""
    valid_labels = nan_to_null(labels).filter(F.col("status").isin(CLOSED, UNCLOSED))
    return _with_model_inputs(valid_labels, strict=True).select(
        *TRAINING_ROW_SCHEMA.names, *extra_columns
    )


def find_unparseable_floors(labels: DataFrame) -> DataFrame:
    """Return the labels excluded from training because their floor cannot be parsed."""
    return labels.filter(is_unreadable_floor(F.col("floor")))


def scoring_rows(listings: DataFrame) -> DataFrame:
    """Build scoring rows from the eligible listings, parsing malformed floors leniently."""
    return _with_model_inputs(listings, strict=False).select(*SCORING_COLUMNS)


@dataclass(frozen=True)
class Encoding:
    """A one-hot encoding of categorical columns. Unknown values are encoded as all zeros."""

    categories: Mapping[str, Sequence[str]]

    @classmethod
    def learned_from(cls, df: DataFrame) -> "Encoding":
        """Fit an encoding on the sorted distinct floor levels and districts.

        A column with exactly two categories drops the first. Both columns take their values from
        short fixed lists, which bounds the data collected to the driver.
        """
        categories_df = df.agg(
            *[F.collect_set(name).alias(name) for name in ("floor_level", "district")]
        )
        categories = {
            name: sorted(values)
            for name, values in categories_df.first().asDict().items()
        }
        return cls(
            {
                name: values[1:] if len(values) == 2 else values
                for name, values in categories.items()
            }
        )

    @property
    def columns(self) -> list[str]:
        """The indicator column names, formed from the source column and category index."""
        return [
            f"{name}_{i}"
            for name, values in self.categories.items()
            for i in range(len(values))
        ]

    @property
    def slots(self) -> list[tuple[str, str]]:
        """The source column and the category of each indicator."""
        return [
            (name, category)
            for name, values in self.categories.items()
            for category in values
        ]

    @property
    def slot_names(self) -> list[str]:
        return [f"{name}_{category}" for name, category in self.slots]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the source columns with their one-hot indicator columns."""
        indicators = [
            F.col(name).eqNullSafe(category).cast("double")
            for name, category in self.slots
        ]
        return df.withColumns(dict(zip(self.columns, indicators))).drop(
            *self.categories
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the sparse encoding: each source column's active indicator index, or null."""
        slot_indices = {name: {} for name in self.categories}
        for index, (name, category) in enumerate(self.slots):
            slot_indices[name][category] = index
        slot_columns = {
            f"{name}_slot": map_value(F.col(name), index_by_category).cast("int")
            for name, index_by_category in slot_indices.items()
        }
        return df.withColumns({**slot_columns, "slot_count": F.lit(len(self.slots))})


FIXED_ENCODING = Encoding(
    {
        "floor_level": FLOOR_LEVELS,
        "district": DISTRICTS,
        "direction": ONE_HOT_DIRECTIONS,
    }
)


def _with_model_inputs(rooms: DataFrame, *, strict: bool) -> DataFrame:
    facility_type_count = sum(
        F.when(F.col(name) >= 1, 1).otherwise(0) for name in FACILITY_COUNT_COLUMNS
    )
    valid_rooms = with_floor_level(filter_with_district(rooms), strict=strict)
    return valid_rooms.withColumn(
        "facility_count", facility_type_count.cast("smallint")
    )
