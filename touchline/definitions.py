"""Reference SQL definitions of the queries, written for DuckDB and not optimized for scale.

Each definition is stored next to its query's code as `<name>.sql` and references input tables by name. A
`-- uses: a, b` directive declares dependencies on other definitions. Tests compare each query with its definition.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map definition names to the SQL files found under this package and `extra_dirs`."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_dirs)
        for path in root.rglob("*.sql")
    }


def definition_sql(name: str, files: Mapping[str, Path]) -> str:
    """Build a self-contained SQL statement for a definition, inlining its dependencies as CTEs.

    `-- uses: a as b` aliases definition `a` as `b`. The alias is also visible to dependencies listed after it.
    """
    sql = files[name].read_text(encoding="utf-8").strip()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    dependencies = [entry.split(" as ") for entry in uses_match[1].split(", ")]
    ctes = ",\n".join(
        f"{entry[-1]} AS MATERIALIZED (\n{definition_sql(entry[0], files)}\n)"
        for entry in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
