"""Test the JDBC calls sent to the serving database and their order, using a mock connection."""

from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from roomlake.schemas import STRING, record
from roomlake.sources.jdbc import Database
from tests.support import collect_sorted_rows

# The URL and user are test placeholders.
DATABASE = Database("jdbc:example://serving", {"user": "nobody"}, connections=3)


@pytest.fixture
def server():
    connection = Mock()
    connection.getMetaData().getIdentifierQuoteString.return_value = "`"
    mock_execute = connection.createStatement().executeLargeUpdate
    mock_execute.return_value = 2
    with (
        patch.object(Database, "connect", return_value=connection),
        patch.object(DataFrameWriter, "jdbc") as mock_write,
    ):
        yield SimpleNamespace(
            connection=connection, execute=mock_execute, write=mock_write
        )


def get_executed_statements(server):
    staging_table = server.write.call_args.args[1]
    return [
        call.args[0].replace(staging_table, "staging")
        for call in server.execute.call_args_list
    ]


def test_reload_stages_in_parallel_and_replaces_rows_in_one_transaction(spark, server):
    DATABASE.reload(spark.range(2), "rooms")
    assert server.write.call_args.kwargs == {
        "mode": "append",
        "properties": dict(user="nobody", numPartitions="3", batchsize="10000"),
    }
    target_writes = [
        call for call in server.write.call_args_list if call.args[1] == "rooms"
    ]
    assert [call.kwargs["mode"] for call in target_writes] == ["ignore"]
    assert get_executed_statements(server) == [
        "DELETE FROM rooms",
        "INSERT INTO rooms (`id`) SELECT `id` FROM staging",
        "DROP TABLE staging",
    ]
    server.connection.setAutoCommit.assert_called_once_with(False)
    server.connection.commit.assert_called_once()


def test_failed_staging_write_leaves_target_table_unchanged(spark, server):
    server.write.side_effect = [None, None, ConnectionError()]
    with pytest.raises(ConnectionError):
        DATABASE.reload(spark.range(2), "rooms")
    assert get_executed_statements(server) == ["DROP TABLE staging"]


def test_reload_rolls_back_on_duplicate_staged_rows(spark, server):
    server.execute.return_value = 3
    with pytest.raises(RuntimeError, match="3 rows"):
        DATABASE.reload(spark.range(2), "rooms")
    server.connection.rollback.assert_called_once()
    server.connection.commit.assert_not_called()


def test_read_partitions_table_by_predicates(spark):
    with patch.object(
        DataFrameReader, "jdbc", return_value=spark.range(1)
    ) as mock_read:
        result_df = DATABASE.read(
            spark, "rooms", record(id=STRING), ["id < 5", "id >= 5"]
        )
    assert mock_read.call_args.kwargs["predicates"] == ["id < 5", "id >= 5"]
    assert collect_sorted_rows(result_df, "id") == ["0"]
