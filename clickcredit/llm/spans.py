"""Spans of regular-expression matches inside texts, with built-in functions only.

A span is a struct (kind, start, stop, text): code points from ``start`` up to, not
including, ``stop``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,stop:int,text:string>"
_BLOCK = 512


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _largest(numbers: Column) -> Column:
    return F.coalesce(F.array_max(numbers), F.lit(0))


def _before(numbers: Column, total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """For each number the total of those before it, from the totals of whole blocks and of the rest."""

    def within(numbers: Column, before: Column) -> Column:
        return F.transform(numbers, lambda _, i: add(before[F.floor(i / _BLOCK).cast("int")], total(
            F.slice(numbers, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK)
        )))

    def blocks(numbers: Column) -> Column:
        every = F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int"))
        totals = F.transform(every, lambda b: total(F.slice(numbers, b * _BLOCK + 1, _BLOCK)))
        return let(totals, lambda totals: F.transform(totals, lambda _, b: total(F.slice(totals, F.lit(1), b))))

    return let(numbers, lambda numbers: let(blocks(numbers), lambda before: within(numbers, before)))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern, which must not match the empty string."""

    def located(gaps: Column, found: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.length(gaps[i]) + F.length(m))
        return let(_before(steps, _total, Column.__add__), lambda before: F.transform(found, lambda m, i: let(
            before[i] + F.length(gaps[i]),
            lambda start: F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m)).alias("stop"), m.alias("text")),
        )))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(let(found, lambda found: F.when(F.size(found) == 0, no_spans()).otherwise(
        let(F.split(text, pattern), lambda gaps: located(gaps, found))
    )), no_spans())


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["stop"]) & (span["start"] < other["stop"]))


def listed(spans: Column) -> Column:
    """The spans as text, ``kind:start:stop``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""

    def rebuilt(spans: Column) -> Column:
        reached = _before(F.transform(spans, lambda s: s["stop"]), _largest, F.greatest)
        pieces = F.zip_with(spans, reached, lambda s, end: F.when(
            s["start"] >= end, F.concat(F.substring(text, end + 1, s["start"] - end), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        ).otherwise(""))
        rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["stop"])) + 1, F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["stop"] - a["stop"]))
    return F.when(F.size(spans) == 0, text).otherwise(let(by_start, rebuilt))
