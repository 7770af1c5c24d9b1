import pytest

from roomlake.errors import LayoutError
from roomlake.jobs.registry import refresh_agents
from roomlake.sources.tables import Table
from tests.support import inject_failure, collect_sorted_rows

# Synthetic registry download with a nonstandard column order.
REGISTRY_CSV = (
    "사무소,자격증번호,등록번호,brkr_nm_encpt,중개업자종별코드,직위구분코드\r\n"
    '"가람, ""나루""\n부동산",7,가-1,가나다,2.0," 1"\r\n'
    '다솜,,나-2," 라,""마""\n\\",미상,\r\n'
    '다솜,,나-2," 라,""마""\n\\",미상,\r\n'
    ",,,,,\r\n"
)
EXPECTED_AGENTS = [
    ("", "", None, None, ""),
    ("가-1", "가나다", 2, 1, "7"),
    *[("나-2", ' 라,"마"\n\\', None, None, "")] * 2,
]


@pytest.fixture
def download(tmp_path_factory):
    def write_csv(text):
        path = tmp_path_factory.mktemp("download") / "agents.csv"
        path.write_bytes(text.encode("euc_kr"))
        return str(path)

    return write_csv


def read_agent_tables(warehouse):
    return [
        collect_sorted_rows(warehouse.table(name).read())
        for name in ("agents", "serving_agents")
    ]


def test_refresh_agents_is_idempotent(warehouse_of, download):
    warehouse = warehouse_of()
    for _ in range(2):
        assert (
            collect_sorted_rows(refresh_agents(warehouse, download(REGISTRY_CSV)))
            == EXPECTED_AGENTS
        )
    assert read_agent_tables(warehouse) == [EXPECTED_AGENTS, EXPECTED_AGENTS]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_line_breaks_in_quoted_fields(warehouse_of, download, line_end):
    lines = [REGISTRY_CSV.partition("\r")[0], ',,1,"가\r\n나\n다\r라",2,1', "", ""]
    agents_df = refresh_agents(warehouse_of(), download(line_end.join(lines)))
    assert collect_sorted_rows(agents_df) == [("1", "가\r\n나\n다\r라", 2, 1, "")]


def test_failed_refresh_leaves_both_tables_unchanged(
    warehouse_of, download, monkeypatch
):
    warehouse = warehouse_of()
    refresh_agents(warehouse, download(REGISTRY_CSV))
    with pytest.raises(LayoutError, match="자격증번호"):
        refresh_agents(warehouse, download(REGISTRY_CSV.replace("자격증번호", "비고")))

    inject_failure(
        monkeypatch,
        Table,
        "stage",
        lambda table, *_: "serving_agents" in table.path.uri,
    )
    with pytest.raises(InterruptedError):
        refresh_agents(warehouse, download(REGISTRY_CSV.replace("가나다", "바사아")))
    assert read_agent_tables(warehouse) == [EXPECTED_AGENTS, EXPECTED_AGENTS]


def test_single_file_download_is_loaded_in_parallel(spark, warehouse_of, download):
    lines = [
        REGISTRY_CSV.partition("\r")[0],
        *(f",,{number},가나다,2,1" for number in range(500)),
    ]
    warehouse = warehouse_of()
    assert refresh_agents(warehouse, download("\n".join(lines))).count() == 500
    export_df = spark.read.text(warehouse.output("agents_csv").location())
    assert len(export_df.inputFiles()) == spark.sparkContext.defaultParallelism
