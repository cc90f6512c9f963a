"""Plain-SQL definitions of the tables and reports, which the tests run in DuckDB to check the Spark code.

Each ``sql/<name>.sql`` file, kept beside the code it describes, is one SELECT over the raw extracts and over other
definitions. The ``$kind(column)`` macro expands to SQL that parses a string column as that field type.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PARSE_INTEGER_SQL = r"CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({0}, ' ') AS INTEGER) END"
_IS_NUMERIC_SQL = r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')"
_PARSE_TIMESTAMP_SQL = r"""CASE WHEN trim({0}, ' ') NOT LIKE '0000%' AND regexp_full_match(
    {0}, ' *\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *'
) THEN TRY_CAST(left(trim({0}, ' '), 26) AS TIMESTAMP) END"""

FIELD_PARSERS_SQL = {
    "text": "nullif({0}, '')",
    "id": """nullif(trim(replace({0}, '"', ''), ' '), '')""",
    "id_without_cr": """nullif(trim(replace(replace({0}, '"', ''), chr(13), ''), ' '), '')""",
    "int": _PARSE_INTEGER_SQL,
    "zip": _PARSE_INTEGER_SQL.format("""replace({0}, '"', '')"""),
    "money": f"CASE WHEN {_IS_NUMERIC_SQL} THEN TRY_CAST(trim({{0}}, ' ') AS DECIMAL(10, 2)) END::DECIMAL(18, 2)",
    "coordinate": f"CASE WHEN {_IS_NUMERIC_SQL} THEN TRY_CAST(trim({{0}}, ' ') AS DECIMAL(10, 8)) END::DOUBLE",
    "time": f"date_trunc('millisecond', {_PARSE_TIMESTAMP_SQL} + INTERVAL 500 MICROSECONDS)",
    "written_time": _PARSE_TIMESTAMP_SQL,
    "standardized": "nullif(lower(trim({0}, ' ')), '')",
}


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: FIELD_PARSERS_SQL[match[1]].format(match[2]),
        sql,
    )


class SqlDefinitions:
    """SQL definitions loaded from this package and any ``extra_roots``."""

    def __init__(self, *extra_roots: Path):
        paths = (
            path
            for root in (Path(__file__).parent, *extra_roots)
            for path in root.glob("*/sql/*.sql")
        )
        self._selects = {
            path.stem: _expand_macros(path.read_text(encoding="utf-8").strip())
            for path in paths
        }

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def _uses(self, name: str) -> list[str]:
        return [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", self._selects[name])
            if table in self
        ]

    def statement(self, name: str) -> str:
        """Build a self-contained query for ``name``, with its transitive dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = self._uses(current)
            pending += [dep for dep in dependencies[current] if dep not in dependencies]
        ctes = (
            f"{table} AS (\n{self._selects[table]}\n)"
            for table in TopologicalSorter(dependencies).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
