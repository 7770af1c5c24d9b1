"""Backfill a streaming job by replaying historical tables through it."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.operators.rows import ensure_min_parallelism
from roomlake.session import run_concurrently
from roomlake.sources.inputs import list_run_dates
from roomlake.sources.paths import StoragePath
from roomlake.streaming.job import StreamJob


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    max_deliveries: int = 3,
) -> DataFrame:
    """Replay the source ``tables`` through the job in date order and return its result.

    The data is split into deliveries of consecutive dates. After each delivery lands, the job
    resumes from its checkpoint and processes all available files, as a scheduled run would.
    """
    sources = {
        name: tables[name].select(schema.names) for name, schema in job.sources.items()
    }
    date_dfs = [df.select(_day(df).alias("ds")) for df in sources.values()]
    days = list_run_dates(reduce(DataFrame.union, date_dfs))
    num_deliveries = min(max_deliveries, len(days))
    first_days = [days[len(days) * i // num_deliveries] for i in range(num_deliveries)]

    landing_path = StoragePath(job.spark, landing_dir)
    with landing_path.staging() as staging_dir:
        write_tasks = [
            partial(_write_deliveries, df, first_days, staging_dir / name)
            for name, df in sources.items()
        ]
        run_concurrently(job.spark, write_tasks)
        for first_day in first_days:
            for name in sources:
                (landing_path / name).make_folder()
                delivery_dir = f"{name}/since={first_day}"
                if (staging_dir / delivery_dir).exists():
                    (staging_dir / delivery_dir).move_to(landing_path / delivery_dir)
            job.start(landing_dir).awaitTermination()
    job.finish()
    return job.result()


def _write_deliveries(
    rows: DataFrame, first_days: list[date], folder: StoragePath
) -> None:
    """Write ``rows`` partitioned by delivery start date in a single pass."""
    candidate_start_dates = F.filter(
        F.lit(first_days).cast("array<date>"), lambda day: day <= _day(rows)
    )
    deliveries_df = ensure_min_parallelism(rows).withColumn(
        "since", F.array_max(candidate_start_dates)
    )
    deliveries_df.write.partitionBy("since").parquet(folder.uri)


def _day(rows: DataFrame) -> Column:
    return F.col("ds") if "ds" in rows.columns else F.col("requested_at").cast("date")
