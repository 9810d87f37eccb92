"""Reference DuckDB SQL for each query, used by the tests to verify results.

Each statement is a file in the ``sql`` directory next to the query's module and references export
tables by name. A line such as ``-- with: file_rows`` declares dependencies on other statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_LIBRARY = Path(__file__).parent


def definitions(*extra_roots: Path) -> dict[str, str]:
    """Return all SQL statements by name, with their transitive dependencies inlined as CTEs."""
    files = [
        file for root in (_LIBRARY, *extra_roots) for file in root.glob("*/sql/*.sql")
    ]
    statements = {file.stem: file.read_text(encoding="utf-8").strip() for file in files}

    def resolve_deps(name: str) -> list[str]:
        directive = re.search(r"^-- with: (.*)$", statements[name], re.MULTILINE)
        direct_deps = directive.group(1).split(", ") if directive else []
        return list(
            dict.fromkeys(n for dep in direct_deps for n in (*resolve_deps(dep), dep))
        )

    def build_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{statements[dep]}\n)" for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{statements[name]}\n)"
            if ctes
            else statements[name]
        )

    return {name: build_sql(name) for name in sorted(statements)}
