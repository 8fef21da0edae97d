"""DuckDB reference SQL that defines the expected query results independently of the Spark code.

Each `.sql` file is one SELECT over the input tables. A `-- uses: a, b` line declares the files it depends on,
and a `${a}` placeholder inlines another file's full statement, evaluated against the tables in scope at that point.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load each SQL file as a self-contained statement, keyed by file stem, with its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text()
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)$", sql_by_name[name], re.MULTILINE)),
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        upstream
                        for dep in direct_deps
                        for upstream in resolve_dependencies(dep)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: build_statement(match[1]),
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    return {name: build_statement(name) for name in sql_by_name}
