"""Reference implementations of the queries in DuckDB SQL.

Each ``<name>.sql`` file is stored next to its query's Spark code. It defines the expected result as
simply as possible, ignoring scalability, and the tests compare the Spark output against it. A first
line of ``-- uses: a, b`` declares dependencies on other definitions, which can be read as tables.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


class SqlDefinitions:
    """A registry of SQL definitions loaded from this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the input tables, with dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})" for cte in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        """Return the transitive dependencies in topological order, followed by ``name``."""
        first_line = self._texts[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_PREFIX).split(",")
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        all_deps = [cte for dep in direct_deps for cte in self._steps(dep.strip())]
        return list(dict.fromkeys([*all_deps, name]))
