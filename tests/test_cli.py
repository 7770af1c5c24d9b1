import pyarrow.parquet as pq
import pytest

from roomlake import cli
from roomlake.schemas import SNAPSHOT_B
from tests.support import create_arrow_table, day, listing, collect_sorted_rows


def test_jobs_read_upstream_outputs_from_warehouse(spark, data_of, tmp_path, capsys):
    path_options = [
        "--data",
        data_of(a_listings=[listing("4711")]),
        "--warehouse",
        str(tmp_path),
    ]
    for job in (["merge"], ["merge"], ["publish", "--single-file"]):
        cli.main(["job", *job, *path_options])
    capsys.readouterr()
    cli.main(["job", "report", "--report", "service_area_listings", *path_options])
    assert "4711" in capsys.readouterr().out

    cli.main(["superseded", str(tmp_path)])
    [line] = capsys.readouterr().out.splitlines()
    assert line.startswith(f"{tmp_path}/merged_listings/v000001-")


def test_query_accepts_run_date_and_writes_parquet(spark, data_of, tmp_path):
    data_dir = data_of(
        b_snapshots=[listing("gone", ds=day(1)), listing("new", ds=day(2))]
    )
    output_dir = str(tmp_path / "labels")
    options = ["--run-date", "2024-08-02", "--data", data_dir, "--output", output_dir]
    cli.main(["query", "label_closed_b", *options])
    assert collect_sorted_rows(spark.read.parquet(output_dir), "room_id") == ["gone"]


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    rows = [listing("bargain", ds=day(1)), listing("bargain", ds=day(2), rent=40)]
    (tmp_path / "b_snapshots").mkdir()
    pq.write_table(
        create_arrow_table(SNAPSHOT_B, rows), tmp_path / "b_snapshots" / "0.parquet"
    )
    options = ["--landing", str(tmp_path), "--folder", f"{tmp_path}/job", "--finish"]
    cli.main(["stream", "price-drops", *options])
    assert "bargain" in capsys.readouterr().out


def test_daily_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "sync-a", "--data", "in", "--warehouse", "out"])
    assert "--run-date" in capsys.readouterr().err
