"""Plain SQL statements that state what some queries return.

Each ``<query>.sql`` file is written in the DuckDB dialect over views named
like the raw tables, in the most direct form
(global windows, visit-by-lead pairs) rather than the scalable one the Spark
jobs use.  The test suite runs both and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
#: Maintained tables return what the report computed once over all input does.
SAME_RESULT = {
    "incremental_campaign_daily": "campaign_daily",
    "stream_attributed_leads": "attributed_leads",
    "stream_campaign_spend": "campaign_spend",
    "stream_daily_organic_visitors": "daily_organic_visitors",
    "stream_last_paid_touch": "visitor_last_paid_touch",
    "stream_unique_visitors_by_key": "unique_visitors_by_key",
}


def statement_names() -> list[str]:
    return sorted([*(p.stem for p in _HERE.glob("*.sql")), *SAME_RESULT])


def statement(name: str) -> str:
    """The SQL of a query; the name of another in braces stands for that query's own SQL."""
    text = (_HERE / f"{SAME_RESULT.get(name, name)}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda other: statement(other[1]), text)
