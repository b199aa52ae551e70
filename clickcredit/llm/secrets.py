"""Credentials inside documents, found through an inverted index of trigrams.

Each rule's pattern is read for the character sequences that any match must contain.
Their trigrams are looked up in the documents' postings; only documents holding all
trigrams of one sequence are searched with the pattern.  Patterns without a sequence of
three characters are searched for in every document.  All work on documents is done by
built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import broadcast_if_small, kept, read_table
from clickcredit.llm.spans import listed, matches, no_spans

_MAX_SEQUENCES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of credential: its pattern, and what a match's text must fulfil besides."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda text: F.lit(True)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, lambda text: F.length(F.regexp_extract(text, _ASSIGNMENT, 2)) >= 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of keys and tokens of widely used services.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
)


def _sequences(nodes) -> list[set[str]]:
    """Runs of a parsed pattern with finitely many spellings, each as the set of them.

    Neighbouring runs are kept apart by an empty set, which stands for anything.
    """
    parser = re._parser
    runs: list[set[str]] = [{""}]
    for kind, value in nodes:
        options: list[set[str]] = [set()]
        if kind is parser.LITERAL:
            options = [{chr(value)}]
        elif kind is parser.IN and all(k is parser.LITERAL for k, _ in value):
            options = [{chr(c) for _, c in value}]
        elif kind is parser.SUBPATTERN:
            options = _sequences(value[-1])
        elif kind is parser.BRANCH:
            branches = [_sequences(branch) for branch in value[1]]
            options = [set().union(*(b[0] for b in branches))] if all(len(b) == 1 for b in branches) else [set()]
        elif kind is parser.MAX_REPEAT:
            low, high, inner = value
            parts = _sequences(inner)
            if high == 1 and len(parts) == 1:
                options = [parts[0] | {""}] if low == 0 else parts
        joined = {a + b for a, b in product(runs[-1], options[0])}
        if len(options) == 1 and options[0] and len(joined) <= _MAX_SEQUENCES:
            runs[-1] = joined
        else:
            runs += [set(), *options, set(), {""}] if options != [set()] else [set(), {""}]
    return runs


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams that a match implies: all trigrams of at least one of the lists.

    Empty if the pattern has no mandatory sequence of three characters.
    """
    runs = [run for run in _sequences(re._parser.parse(pattern)) if run]
    best = max(runs, key=lambda run: (min(map(len, run)), -len(run)))
    if min(map(len, best)) < 3:
        return []
    lists = {tuple(sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in (s.lower() for s in best)}
    return [list(trigrams) for trigrams in sorted(lists) if not any(set(other) < set(trigrams) for other in lists)]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: (trigram, doc_id) for each that a text holds, in any case."""
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return (
        documents.select("doc_id", F.lower("text").alias("lowered"))
        .select("doc_id", F.explode_outer(present).alias("trigram"))
        .where("trigram is not null")
    )


def rule_candidates(documents: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per doc_id the kinds (array) of those rules whose trigram query its postings fulfil."""
    clauses = [
        (rule.kind, number, trigram, len(trigrams))
        for rule in rules for number, trigrams in enumerate(trigram_query(rule.pattern)) for trigram in trigrams
    ]
    wanted = documents.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    return (
        trigram_postings(documents, sorted({c[2] for c in clauses}))
        .join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("found"))
        .where("found = needed")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Every credential of every document: (doc_id, spans), spans by start, then in the order of the rules.

    One row returns for each input row; a NULL text has no spans.  Rows sharing an id, or
    without one, are searched alike if any of them is a candidate.
    """
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    texts = documents.select("doc_id", "text")
    if indexed:
        candidates = kept(rule_candidates(documents, tuple(r for r in rules if r.kind in indexed)))
        same = F.expr("given.doc_id <=> candidate.doc_id")
        texts = texts.alias("given").join(broadcast_if_small(candidates).alias("candidate"), same, "left").select("given.*", "kinds")
    found = []
    for rule in rules:
        spans = _valid_matches(rule)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(no_spans()) if rule.kind in indexed else spans)
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    by_start = F.array_sort(F.concat(*found), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        (F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int")
    ))
    return texts.select("doc_id", by_start.alias("spans"))


def _valid_matches(rule: SecretRule) -> Column:
    return F.filter(matches(F.col("text"), rule.kind, rule.pattern), lambda span: rule.valid(span["text"]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document, counted for the base rules and listed for all."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind
