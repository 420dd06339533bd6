"""Reference SQL definitions of the queries.

A ``.sql`` file next to a job is its reference implementation, written for clarity rather than scale. The files
use the DuckDB dialect, reference the input tables by name, and may reference one another by file name.
The tests compare each job's output with that of its reference query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# Shared expressions, referenced in the SQL files as <<name>>.
_SQL_MACROS = {
    "space": r"[\t-\r\x{85}\pZ]",
    "outer_space": r"^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$",
    "number": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "located": "coalesce(abs(latitude) < 90 AND abs(longitude) < 180, false)",
    "placed": "coalesce(abs(latitude) < 90 AND abs(longitude) < 180 AND (latitude <> 0 OR longitude <> 0), false)",
    "empty_site": "coalesce(name_botanical IN ('Vacant site', 'Stump'), false)",
    "modified_on": r"""CASE WHEN regexp_full_match(date_modified, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
        THEN try_strptime(date_modified, '%m/%d/%Y %I:%M:%S %p')::DATE END""",
    "metres_from_a_to_b": """2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))""",
    # Bit n (zero-based) is the next longitude bit if n is even and the next latitude bit if n is odd.
    "geohash": """CASE WHEN abs(latitude) < 90 AND abs(longitude) < 180 THEN array_to_string([
        '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_sum([
            (floor(if(n % 2 = 0, longitude / 360 + 0.5, latitude / 180 + 0.5) * 2 ** (n // 2 + 1))::BIGINT % 2)
                << (4 - n % 5)
            FOR n IN range(5 * letter, 5 * letter + 5)
        ])::INT] FOR letter IN range(9)], '') END""",
}


def _load_sql(name: str) -> str:
    sql = re.sub(
        r"^\s*--.*\n",
        "",
        _SQL_FILES[name].read_text(encoding="utf-8"),
        flags=re.MULTILINE,
    )
    return re.sub(r"<<(\w+)>>", lambda match: _SQL_MACROS[match[1]], sql)


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = _load_sql(name)
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in _SQL_FILES:
                _resolve_dependencies(table, sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name


def build_query(name: str) -> str:
    """Build a self-contained query from ``<name>.sql``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
