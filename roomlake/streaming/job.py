"""Base class for streaming jobs: a job directory, a checkpoint and an idempotent batch writer."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomlake.schemas import INPUT_SCHEMAS
from roomlake.session import apply_job_settings
from roomlake.sources.paths import StoragePath


def source(table: str, *columns: str) -> dict[str, StructType]:
    """Map an input table name to its declared schema, projected to ``columns`` if given."""
    schema = INPUT_SCHEMAS[table]
    return {
        table: StructType([schema[name] for name in columns]) if columns else schema
    }


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    Spark retries ``write_batch`` if the query stopped before committing the micro-batch. All
    writes are therefore keyed by batch ID, so a new job instance using the same directory resumes
    without losing or duplicating rows.
    """

    # Maps each input table name to the schema of the columns that the job reads.
    sources: dict[str, StructType]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``<landing_dir>/<source>`` and its subdirectories.

        The job polls for new files every ``trigger_interval``. If no interval is given, it
        processes the available files and stops.
        """
        apply_job_settings(self.spark)
        options = {"recursiveFileLookup": True}
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = max_files_per_trigger
        streams = [
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{landing_dir}/{name}")
            for name, schema in self.sources.items()
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").uri)
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation over ``sources``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def finish(self) -> None:
        """Signal end of input once the query has stopped, so jobs can flush a pending last day."""
