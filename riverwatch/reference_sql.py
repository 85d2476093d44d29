"""Reference SQL of the jobs, for DuckDB over the gauge tables registered as views.

Each `<job>.sql` file lies beside the module that implements the job and
states in plain SQL what the job returns: self-joins, UNION ALL and
DISTINCT ON forms rather than the one-pass Spark plans, so comparing the two
tests the rewrites. The parameters are those of the registered jobs.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
