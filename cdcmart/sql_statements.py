"""Reference queries in DuckDB SQL, used to verify job output.

A job's query is the `.sql` file of the same name next to its code. It reads the input tables by
name and may use the common table expressions (CTEs) in `plans/shared_rules.sql`. A `{{name}}`
placeholder expands to another job's query.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_RULES_PATH = _PACKAGE_DIR / "plans" / "shared_rules.sql"


def list_sql_jobs() -> list[str]:
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_RULES_PATH
    )


def _read_sql_without_comments(path: Path) -> str:
    return re.sub(r"(?m)^--.*\n", "", path.read_text(encoding="utf-8")).strip()


def load_job_sql(job_name: str) -> str:
    """Return the job's SQL with shared CTEs added and placeholders expanded."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    sql = with_shared_rules(_read_sql_without_comments(path))
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_job_sql(match[1]), sql)


def with_shared_rules(query: str) -> str:
    """Prepend the shared CTEs that the query references, directly or transitively."""
    required_ctes: list[str] = []
    for cte in reversed(_read_sql_without_comments(_SHARED_RULES_PATH).split("\n\n")):
        if re.search(rf"\b{cte.split()[0]}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, cte)
    cte_sql = ",\n".join(required_ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if required_ctes else query
