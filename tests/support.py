"""Helpers for building small test tables and comparing results. All rows are synthetic."""

import json
import math
from contextlib import ExitStack, contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from roomlake.schemas import INPUT_SCHEMAS, MERGED_LISTING_SCHEMA
from roomlake.session import setting
from roomlake.sql_definitions import SqlDefinitions

SQL_DEFINITIONS = SqlDefinitions()
RUN_DATE = date(2024, 8, 20)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

_response_ids = count(1)


def day(day_of_month):
    """Return the given date in August 2024."""
    return date(2024, 8, day_of_month)


def listing(room_id, **overrides):
    """Build a realistic row for either platform or the label table, with a per-room address."""
    return {
        "room_id": room_id,
        "platform": "A",
        "room_type": "원룸",
        "floor": "3",
        "area": 20.0,
        "deposit": 1200,
        "rent": 50,
        "maintenance_fee": 5.0,
        "address": f"서울시 마포구 가람동 {room_id}",
        "latitude": 37.5,
        "longitude": 127.0,
        "property_link": f"https://rooms.example/{room_id}",
        "status": 0,
        "ds": day(19),
        **overrides,
    }


def response(body, ds=RUN_DATE, minute=0, http_status=200, **request_fields):
    """Build a raw response row, serializing the body as JSON unless it is a string or None."""
    return {
        "response_id": next(_response_ids),
        "ds": ds,
        "fetched_at": datetime.combine(ds, time(2)) + timedelta(minutes=minute),
        "http_status": http_status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **dict(
            cell="wydm0", room_id="1", agent_no="1", crawl_id=1, page_no=1, kind="near"
        ),
        "category_code": "MT1",
        **request_fields,
    }


def id_list_response(*ids, **overrides):
    return response({"items": [{"itemId": room_id} for room_id in ids]}, **overrides)


def detail(room_id, ds=RUN_DATE, minute=0, rent=50, agent_no=1, **item):
    item = {
        "itemId": room_id,
        "status": "open",
        "roomType": "원룸",
        "serviceType": "원룸",
        "price": {"deposit": 1200, "rent": rent},
        "location": {"lat": 37.5, "lng": 127.0},
        **item,
    }
    body = {"item": item, "agent": {"agentUserNo": agent_no}}
    return response(body, ds, minute, room_id=str(room_id))


def entry(room_id, **overrides):
    return {
        "id": room_id,
        "priceTitle": "1000/50",
        "roomDesc": "3층, 19.5m², 관리비 7만",
        "randomLocation": {"lat": 37.5, "lng": 127.0},
        **overrides,
    }


def make_page_response(page_no, *entries, **overrides):
    return response(
        {"result": {"roomList": list(entries)}}, page_no=page_no, **overrides
    )


def place(place_id, category_code, metres_north):
    """Build a place row due north of the default ``listing`` coordinates."""
    latitude = 37.5 + metres_north / METRES_PER_DEGREE
    return {
        "place_id": place_id,
        "category_code": category_code,
        "latitude": latitude,
        "longitude": 127.0,
    }


def search(request_id, neighbourhood="가람동", on=19, **overrides):
    return {
        "request_id": request_id,
        "visitor_id": 1,
        "requested_at": datetime.combine(day(on), time(23, 59)),
        "neighbourhood": neighbourhood,
        **overrides,
    }


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def create_dataframe(spark, rows, schema=MERGED_LISTING_SCHEMA):
    """Create a DataFrame from dicts. ``schema`` may also be the name of an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, or as scalars if exactly one column is given."""
    rows = _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def database(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir, name, query="FROM result"):
    """Return the rows of a SQL definition, or of a query that references it as ``result``."""
    statement = f"WITH result AS ({SQL_DEFINITIONS.statement(name)}) {query}"
    with database(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        assert (
            actual_row == expected_row or list(actual_row) == approx_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def override_spark_conf(spark, overrides):
    """Apply session config overrides and return a context manager that reverts them on exit."""
    stack = ExitStack()
    for key, value in overrides.items():
        stack.enter_context(setting(spark, key, value))
    return stack


@contextmanager
def before_each_action(visit):
    """Call ``visit`` with every DataFrame just before it is written, checkpointed or collected."""

    def patch_action(cls, name, get_df):
        original = getattr(cls, name)

        def wrapper(target, *args, **kwargs):
            visit(get_df(target))
            return original(target, *args, **kwargs)

        patch.setattr(cls, name, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv"):
            patch_action(DataFrameWriter, name, lambda writer: writer._df)
        for name in ("checkpoint", "collect"):
            patch_action(DataFrame, name, lambda df: df)
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_join_and_generator_rows(query):
    """Run a query and sum the output rows of its joins and generators, including checkpoints."""

    def count_output_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_output_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_output_rows(node.plan())
        is_join_or_generator = "Join" in node_type or node_type == "GenerateExec"
        children = node.children()
        child_total = sum(
            count_output_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            node.metrics().apply("numOutputRows").value() if is_join_or_generator else 0
        )

    captured_dfs = []
    with before_each_action(captured_dfs.append):
        query().collect()
    return sum(
        count_output_rows(df._jdf.queryExecution().executedPlan())
        for df in captured_dfs
    )


def inject_failure(monkeypatch, target, name, when=lambda *args: True):
    """Patch a function to raise if ``when(*args)`` is true, simulating an interrupted run."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def _sort_rows(rows):
    def sort_key(value):
        if value is None:
            return (2, 0)
        return (1, 0) if isinstance(value, float) and math.isnan(value) else (0, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
