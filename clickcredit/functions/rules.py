"""Business rules as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage codegen.
Text is compared exactly as stored: no trimming and no case folding, because
the reports treat ``CPC`` or `` cpc`` as a different (unpaid) medium.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# utm_medium values that count as a paid click, matched exactly.
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# utm_medium of organic search traffic.
ORGANIC_MEDIUM = "organic"

# CRM stages: a won deal and a deal closed as lost.
WON_STATUS = 142
LOST_STATUS = 143

# Legacy closing reason ("successfully completed") that also marks a purchase.
PURCHASE_REASON = "Успешно реализовано"

# utm_source values of the two ad platforms in the spend pivot.
VK_SOURCE = "vk"
YANDEX_SOURCE = "yandex"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", mediums=PAID_MEDIUMS) -> Column:
    """True for a paid medium; a NULL medium is unpaid (never NULL)."""
    return F.coalesce(col(medium).isin(*mediums), F.lit(False))


def is_purchase(status_id: str | Column = "status_id",
                closing_reason: str | Column = "closing_reason") -> Column:
    """Won status or the legacy success reason (never NULL)."""
    return F.coalesce(col(status_id) == WON_STATUS, F.lit(False)) | F.coalesce(
        col(closing_reason) == PURCHASE_REASON, F.lit(False)
    )


def is_paying(amount: str | Column = "amount") -> Column:
    """A non-zero amount, refunds included; NULL and 0 are not paying."""
    return F.coalesce(col(amount) != 0, F.lit(False))


def is_open(status_id: str | Column = "status_id") -> Column:
    """A deal still in an open CRM stage (neither won nor lost)."""
    return F.coalesce(~col(status_id).isin(WON_STATUS, LOST_STATUS), F.lit(False))


def day(ts: str | Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    return F.trunc(col(ts), "month")


def week_start(ts: str | Column) -> Column:
    """Monday of the week."""
    return F.date_trunc("week", col(ts)).cast("date")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days from one timestamp's day to another's."""
    return F.datediff(day(later), day(earlier)).cast("bigint")


def page_of(landing_page: str | Column = "landing_page") -> Column:
    """Landing page without its query string."""
    return F.substring_index(col(landing_page), "?", 1)


def channel_of(source: str | Column = "source", medium: str | Column = "medium") -> Column:
    """'source / medium' with a NULL part written as 'null'."""
    return F.concat_ws(
        " / ", F.coalesce(col(source), F.lit("null")), F.coalesce(col(medium), F.lit("null"))
    )


def normalized_text(c: str | Column) -> Column:
    """Trim Unicode white space at both ends and lower-case (NULL stays NULL)."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL with fewer than two such rows or when either side is constant (where
    ``corr`` itself would divide by zero), and clamped to [-1, 1] against
    rounding.
    """
    y, x = col(y).cast("double"), col(x).cast("double")
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # greatest and least skip NULLs, so clamp only a present value
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the calendar parts, so no time zone is involved (casting to a
    zoned timestamp would fold or skip hours at daylight-saving changes).
    """
    ts = col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microsecond fraction
    return days * 86_400_000_000 + minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def latest_first(ts: str | Column) -> list[Column]:
    """Sort keys under which a later time is smaller and a NULL time smallest."""
    ts = col(ts)
    return [ts.isNotNull(), F.coalesce(-wall_clock_micros(ts), F.lit(0))]


def earliest_first(ts: str | Column) -> list[Column]:
    """Sort keys under which an earlier time is smaller and NULL comes last."""
    ts = col(ts)
    return [ts.isNull(), F.coalesce(ts, F.lit(None).cast("timestamp_ntz"))]


def ascending_nulls_last(*cols: str | Column) -> list[Column]:
    """Sort keys for ascending order with NULLs after every value."""
    keys: list[Column] = []
    for c in cols:
        c = col(c)
        keys += [c.isNull(), c]
    return keys
