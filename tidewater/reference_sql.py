"""Reference SQL (DuckDB dialect) for jobs whose result is fully determined.

Each ``plans/sql/<job>.sql`` file is the final SELECT of one job over the raw
tables, registered as views under their names; its ``-- needs:`` line names
the shared fragments (CTE lists) it is built on.  The SQL states the same
rules differently from the Spark plans (the SCD2 history, for one, is
computed as runs of consecutive versions rather than by applying releases
in turn), which is what makes it a useful check.
"""

from __future__ import annotations

import os

from tidewater.functions.numbers import NUMBER_PATTERN
from tidewater.operators.dedup import WORK_TIEBREAK_COLUMNS, WORK_TIEBREAK_LISTS
from tidewater.plans.ops import RELEASE_FOLDER

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "sql")
FRAGMENTS = {"release_landing", "air_release_history", "works_current", "lineage_walk"}
# White space as Python's str.isspace() defines it, in RE2 syntax.
RE2_WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


TIEBREAK = ", ".join([f"{c} DESC NULLS LAST" for c in WORK_TIEBREAK_COLUMNS]
                     + [f"array_to_string({c}, '|') DESC NULLS LAST" for c in WORK_TIEBREAK_LISTS])


def _fill(text: str) -> str:
    return (text.replace("{ws}", RE2_WHITE_SPACE).replace("{num}", NUMBER_PATTERN)
            .replace("{release}", RELEASE_FOLDER).replace("{tiebreak}", TIEBREAK))


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def job_sql(name: str) -> str:
    text = _read(name)
    needs = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    body = _body(text)
    if needs:
        body = "WITH " + ",\n".join(_body(_read(n)) for n in needs) + "\n" + body
    return _fill(body)


def all_sql() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {n: job_sql(n) for n in names if n not in FRAGMENTS}
