"""Reference implementations of the queries in DuckDB SQL.

Each file in ``sql`` defines the table it is named after, based on the extracts and other files.
The SQL is written for readability and single-node execution. Tests validate the queries against it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

# Macros for two functions that DuckDB lacks, mapping each call pattern to its SQL expansion.
SHORTHANDS = {
    r"title_case\((\w+)\)": (
        r"array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(\1, ' ')), ' ')], ' ')"
    ),
    r"rounded_ratio\(([^,]+), ([^,]+), (0\.0*1)\)": (
        r"(sign(\1) * (((abs(\1) * 200 * (1 / \3)::INT)::HUGEINT + ((\2) * 100)::HUGEINT)"
        r" // nullif(((\2) * 200)::HUGEINT, 0))::BIGINT * \3)"
    ),
}


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load each SQL file as a standalone query with its dependencies as CTEs, keyed by name."""
    queries = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order."""
        refs = [
            ref
            for ref in re.findall(r"(?:FROM|JOIN) (\w+)", queries[name])
            if ref in queries
        ]
        return list(
            dict.fromkeys(dep for ref in refs for dep in (*resolve_deps(ref), ref))
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})" for cte in (*resolve_deps(name), name)
        )
        for pattern, expansion in SHORTHANDS.items():
            ctes = re.sub(pattern, expansion, ctes)
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(queries)}
