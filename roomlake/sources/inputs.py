"""Input tables at ``<data_dir>/<name>.parquet``: one file or a directory partitioned by ``ds``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.errors import MissingDataError
from roomlake.schemas import INPUT_SCHEMAS
from roomlake.session import apply_job_settings
from roomlake.sources.paths import StoragePath

# Default run dates: the last day in the stored tables and the first day of landed data.
LAST_STORED_DAY = date(2024, 8, 19)
FIRST_LANDED_DAY = date(2024, 8, 20)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    apply_job_settings(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_input_path(data_dir, name))


def read_latest_day(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the rows for the latest run date."""
    return filter_by_day(
        read_input(spark, data_dir, name), get_latest_day(spark, data_dir, name)
    )


def get_latest_day(
    spark: SparkSession, data_dir: str, name: str, as_of: date | None = None
) -> date | None:
    """Return the latest run date, on or before ``as_of`` if given. Other partitions are pruned."""
    df = read_input(spark, data_dir, name)
    df = df.filter(F.col("ds") <= as_of) if as_of else df
    for partition_dir in reversed(
        StoragePath(spark, _input_path(data_dir, name)).names("ds=")
    ):
        day = date.fromisoformat(partition_dir.removeprefix("ds="))
        if day <= (as_of or day) and not filter_by_day(df, day).isEmpty():
            return day
    return df.agg(F.max("ds")).first()[0]


def input_versions(spark: SparkSession, data_dir: str, name: str) -> dict[date, str]:
    """Return a hash of file metadata per run date. Partitioned tables are listed, not scanned."""
    location = _input_path(data_dir, name)
    if StoragePath(spark, location).names("ds="):
        df = spark.read.format("binaryFile").load(location)
    else:
        df = read_input(spark, data_dir, name)
    if "ds" not in df.columns:
        return {}
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = df.select(
        "ds", F.xxhash64(*metadata_columns).alias("file")
    ).distinct()
    return dict(file_hashes.groupBy("ds").agg(F.hex(F.bit_xor("file"))).collect())


def filter_by_day(df: DataFrame, day: date | None) -> DataFrame:
    """Filter to one run date. The predicate is pushed down, so other dates aren't read."""
    return df.filter(F.col("ds") == F.lit(day))


def require_day(df: DataFrame, day: date, description: str) -> DataFrame:
    """Filter to one run date, raising if empty so missing data isn't mistaken for zero listings."""
    df = filter_by_day(df, day)
    if df.isEmpty():
        raise MissingDataError(f"there is no {description} for {day}")
    return df


def list_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order. One value per day is safe to collect."""
    return sorted(df.agg(F.collect_set("ds")).first()[0])


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
