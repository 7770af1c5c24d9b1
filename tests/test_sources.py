from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from roomlake.errors import MissingDataError
from roomlake.plans.listings.current import served_listings
from roomlake.schemas import BIGINT, FLOAT, STRING, record
from roomlake.session import get_shared_dir
from roomlake.sources.csv_files import read_export, write_export
from roomlake.sources.inputs import (
    list_run_dates,
    filter_by_day,
    read_input,
    read_latest_day,
)
from roomlake.sources.paths import StoragePath
from roomlake.sources.tables import PartitionedTable, Table, find_superseded_versions
from tests.support import day, create_dataframe, listing, collect_sorted_rows


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(StoragePath(spark, tmp_path))
    with pytest.raises(MissingDataError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr("IF(id = 7, raise_error('lost'), id) id")
        )
    assert collect_sorted_rows(table.read(), "id") == [0, 1, 2]

    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_rows(table.read(), "id") == [1, 2]


def test_replaces_partitions_independently_and_lists_superseded_versions(
    spark, tmp_path
):
    root = StoragePath(spark, tmp_path)
    table = PartitionedTable(root / "numbers")
    schema = record(id=BIGINT)
    assert table.read(schema).count() == 0
    table[day(1)].replace(spark.range(1))
    table[day(2)].replace(spark.range(10, 12))
    superseded_location = table[day(2)].location()
    table[day(2)].replace(spark.range(20, 21))
    table[day(3)].stage(spark.range(30, 31))

    assert collect_sorted_rows(table.read(schema), "id") == [0, 20]
    assert (table.last_key(), table.last_key(before=day(2))) == (
        "2024-08-02",
        "2024-08-01",
    )
    assert [version.uri for version in find_superseded_versions(root)] == [
        superseded_location
    ]


def test_reads_date_partitioned_inputs(spark, tmp_path):
    snapshots_df = create_dataframe(
        spark, [listing("1", ds=day(1)), listing("2", ds=day(2))], "b_snapshots"
    )
    snapshots_df.write.partitionBy("ds").parquet(f"{tmp_path}/b_snapshots.parquet")
    input_df = read_input(spark, str(tmp_path), "b_snapshots")
    assert list_run_dates(input_df) == [day(1), day(2)]
    assert collect_sorted_rows(filter_by_day(input_df, day(2)), "room_id") == ["2"]

    (tmp_path / "b_snapshots.parquet" / "ds=2024-08-03").mkdir()
    assert collect_sorted_rows(
        read_latest_day(spark, str(tmp_path), "b_snapshots"), "room_id"
    ) == ["2"]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trip(spark, tmp_path, single_file):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "\\",
        'a\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
    ]
    texts += ["\\N", "null", "\x00", "﻿가", "😀", "긴" * 100_000]
    numbers = [None, 7.1, -0.0, 1e-30, 3.4e38, float("inf")]
    schema = record(first=STRING, whole=BIGINT, measure=FLOAT, last=STRING)
    rows = [dict(zip(schema.names, (text, -(2**63), 0.1, text))) for text in texts]
    original_df = create_dataframe(
        spark, rows + [{"measure": number} for number in numbers], schema
    )

    write_export(original_df, f"{tmp_path}/export", single_file)
    assert collect_sorted_rows(
        read_export(spark, f"{tmp_path}/export", schema)
    ) == collect_sorted_rows(original_df)
    assert not single_file or len(list(Path(tmp_path).glob("export/*.csv"))) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["/shared"]


def test_query_prunes_columns_and_pushes_down_latest_date_filter(
    spark, sample_dir, capsys
):
    served_listings(spark, sample_dir, "latitude").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(ds,2024-08-19)" in plan and "image_link" not in plan
    assert plan.count("row_number(), 1, Partial") == 2
