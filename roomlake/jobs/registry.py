"""The daily load of the public agent registry."""

from functools import partial

from pyspark.sql import DataFrame

from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.agents.registry import typed_agents
from roomlake.schemas import AGENT_SCHEMA
from roomlake.sources.csv_files import read_export, registry_download, write_export
from roomlake.sources.tables import publish


def refresh_agents(warehouse: Warehouse, download: str) -> DataFrame:
    """Convert the EUC-KR download to UTF-8 CSV and overwrite both agent tables from it.

    Both tables are staged before either is published, so a failed run changes neither. Fields may
    be multiline, so each file is parsed by a single task and then repartitioned for parallelism.
    """
    spark = warehouse.spark
    with registry_download(spark, download) as raw_df:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, len(raw_df.inputFiles())
        )
        agents = typed_agents(raw_df.repartition(num_partitions))
        export_path = warehouse.output("agents_csv").write(
            partial(write_export, agents)
        )
    staged_agents = warehouse.table("agents").stage(
        read_export(spark, export_path, AGENT_SCHEMA)
    )
    staged_serving = warehouse.table("serving_agents").stage(
        spark.read.schema(AGENT_SCHEMA).parquet(staged_agents.uri)
    )
    for version in (staged_agents, staged_serving):
        publish(version)
    return current_agents(warehouse)


def current_agents(warehouse: Warehouse) -> DataFrame:
    """Read the agent table, falling back to the raw registry input before its first refresh."""
    table = warehouse.table("agents")
    return (
        table.read(AGENT_SCHEMA)
        if table.exists()
        else typed_agents(warehouse.input("agent_registry"))
    )
