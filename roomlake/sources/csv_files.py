"""Lossless CSV exports and a reader for the agent registry's EUC-KR download."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomlake.errors import LayoutError
from roomlake.schemas import STRING, record
from roomlake.session import setting

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

REGISTRY_ENCODING = "EUC-KR"

# Maps the required registry CSV headers to output column names.
REGISTRY_HEADERS = {
    "등록번호": "registration_number",
    "brkr_nm_encpt": "agent_name",
    "중개업자종별코드": "agent_code",
    "직위구분코드": "position_code",
    "자격증번호": "certificate_number",
}


def write_export(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write UTF-8 CSV with a header. Nulls become empty fields and empty strings are quoted.

    ``single_file`` writes through one task and is meant for consumers of small exports.
    """
    rows = rows.repartition(1) if single_file else rows
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_export``. A header mismatch or malformed row fails the job."""
    # Spark reads empty strings as null unless nullValue is overridden, so use a random sentinel
    # that won't occur in the data. Unquoted empty fields are still read as null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)
        .options(enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def allow_all_charsets(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow charsets beyond Unicode and Latin-1. Spark checks this when a job runs."""
    return setting(spark, "spark.sql.legacy.javaCharsets", "true")


@contextmanager
def registry_download(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the five required registry columns as strings; consume them inside the ``with`` block.

    Columns are matched by header name, so the publisher may add or reorder columns.
    """

    def build_reader():
        return spark.read.options(
            **CSV_OPTIONS, encoding=REGISTRY_ENCODING, multiLine=True
        )

    with allow_all_charsets(spark):
        raw_headers = build_reader().csv(path).columns
        headers = [header.removesuffix("\r") for header in raw_headers]
        if missing := [header for header in REGISTRY_HEADERS if header not in headers]:
            raise LayoutError(
                f"the registry download at {path} lacks the columns {missing}"
            )
        schema = record(**dict.fromkeys(raw_headers, STRING))
        df = (
            build_reader()
            .schema(schema)
            .option("enforceSchema", False)
            .csv(path)
            .toDF(*headers)
        )
        if raw_headers != headers:
            df = _strip_carriage_returns(df)
        yield df.select(
            [F.col(header).alias(name) for header, name in REGISTRY_HEADERS.items()]
        )


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Remove trailing CRs and blank lines. Spark's CRLF handling would also alter quoted fields."""
    last_column = df.columns[-1]
    is_blank_line = df[0].eqNullSafe("\r") & df[-1].isNull()
    return df.filter(~is_blank_line).withColumn(
        last_column, F.regexp_replace(df[-1], r"\r\z", "")
    )
