"""Reference SQL (DuckDB dialect) that states what each job returns.

The statements run over the four landing tables registered as views under
their names.  ``landing.sql`` holds the shared CTEs (path lineage, the
exactly-one-object check, raw fields as text and the typing rules); each
``<job>.sql`` is the final query over them.  Jobs stamped with a run time take
it through the ``:run_ts`` placeholder.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "landing")


def uses_run_ts(name: str) -> bool:
    return ":run_ts" in (SQL_DIR / f"{name}.sql").read_text()


def _literal(ts: datetime) -> str:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return "TIMESTAMPTZ '" + ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00") + "'"


def reference_sql(name: str, run_ts: datetime | None = None, run_ts2: datetime | None = None) -> str:
    """Full DuckDB statement for job ``name``.

    ``run_ts`` fills ``:run_ts``; ``run_ts2`` (default: a day after ``run_ts``)
    fills ``:run_ts2`` for jobs that merge a second batch.
    """
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if ":run_ts" in body:
        if run_ts is None:
            raise ValueError(f"{name} needs a run_ts")
        second = run_ts2 if run_ts2 is not None else run_ts + timedelta(days=1)
        body = body.replace(":run_ts2", _literal(second)).replace(":run_ts", _literal(run_ts))
    landing = (SQL_DIR / "landing.sql").read_text()
    landing = "\n".join(line for line in landing.splitlines() if not line.startswith("--"))
    return f"WITH\n{landing}\nSELECT * FROM (\n{body}\n) AS result"
