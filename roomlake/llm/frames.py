"""Shared DataFrame helpers for the corpus operators."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.session import setting, get_shared_dir
from roomlake.sources.paths import StoragePath

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible over trillions of values."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *columns)), 16, "0") for salt in (0, 1)
    ]
    return F.unhex(F.concat(*hashes))


def create_scratch_dir(spark: SparkSession) -> StoragePath:
    """Create a directory shared by all executors for the lifetime of the application."""
    return StoragePath(spark, get_shared_dir(spark)).make_session_folder()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss.

    Unlike a checkpoint, it supports column pruning. Upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    path = (create_scratch_dir(spark) / "rows").uri
    with setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so IDs are stable across retries."""
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()))


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` distinct rows, selected and ordered by a hash of their values.

    Rows are prefiltered by a hash threshold, so the scan emits only about ``2 * limit`` of them.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute roomlake as a zip so Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark)
    zip_path = scratch_dir / f"{Path(scratch_dir.uri).name}.zip"
    zip_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
