"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name
returns, over the input tables registered as views under their own names.
Files whose names start with ``_`` hold shared common table expressions;
they are prepended when a query refers to one of them.  Tests run these
statements in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _cte_names(text: str) -> list[str]:
    return re.findall(r"^(\w+) AS \(", text, flags=re.MULTILINE)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    shared, text = [], body
    for part in sorted(SQL_DIR.glob("_*.sql"), reverse=True):  # a file may use those before it
        ctes = _strip_comments(part.read_text())
        if any(re.search(rf"\b{n}\b", text) for n in _cte_names(ctes)):
            shared.insert(0, ctes)
            text += ctes
    if not shared:
        return body
    prefix = "WITH " + ",\n".join(shared)
    if re.match(r"(?i)^with\s", body):
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body
