"""Reference implementations of the jobs in plain DuckDB SQL, for documentation and tests.

Each package stores them as ``sql/<job>.sql``. Shared steps live in ``sql/steps/<name>.sql``; when a
statement references one as a table, it is added as a common table expression (CTE).
"""

import re
from importlib.resources import files
from types import ModuleType


def load_job_sql(*packages: ModuleType) -> dict[str, str]:
    """Return the packages' SQL statements by job name, with shared steps added as CTEs."""
    statements = _read_sql_files(packages, "sql")
    steps = _read_sql_files(packages, "sql/steps")

    def add_ctes(sql: str) -> str:
        referenced_steps = [
            name for name in steps if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
        ]
        if not referenced_steps:
            return sql
        ctes = ",\n".join(
            f"{name} AS (\n{add_ctes(steps[name])})" for name in referenced_steps
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})"

    return {name: add_ctes(sql) for name, sql in statements.items()}


def _read_sql_files(packages: tuple[ModuleType, ...], subdir: str) -> dict[str, str]:
    directories = [files(package).joinpath(subdir) for package in packages]
    entries = [
        file
        for directory in directories
        if directory.is_dir()
        for file in directory.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(entries, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
