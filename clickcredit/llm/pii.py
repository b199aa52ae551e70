"""Personal data in documents: fixed formats first, then boosted trees over wider candidates.

Strict patterns with checks (octets, check digits, digit counts) find the certain
spans.  Generous generators propose further candidates: numbers and addresses in looser
spellings, such as phone numbers without '+', 'name (at) host.org' and IPv6 addresses.
Boosted trees, fitted for each kind, judge a candidate by its format and the text around it;
those above a threshold calibrated for precision are added.  The trees learn from made-up values, loosely
spelled personal data and harmless look-alikes, set into places of the documents, so what
they can find does not depend on what the strict patterns reach.  All work on documents is
done by built-in functions: the fitted trees become one expression of conditions.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import kept, read_table
from clickcredit.llm.spans import let, listed, matches, no_spans, overlaps, redacted

#: So many places in documents, chosen by a hash of their ids, take up the made-up values to train on.
TRAINING_PLACES = 400
#: Share of accepted candidates that must be personal data, on places kept from training.
MIN_PRECISION = 0.995
BOOSTING_ROUNDS, TREE_DEPTH = 10, 4
_CONTEXT_CHARS = 24
_AT, _DOT = r"[(\[]at[)\]]", r"[(\[]dot[)\]]"
_HEX = "[0-9A-Fa-f]{1,4}"

_OCTETS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


@dataclass(frozen=True)
class StrictFormat:
    """A kind of personal data: ``needs`` is a cheap test that any text with a match passes."""

    kind: str
    pattern: str
    needs: Callable[[Column], Column]
    valid: Callable[[Column], Column] = lambda text: F.lit(True)


def _has_digits(text: Column) -> Column:
    return text.rlike("[0-9]")


#: Possessive quantifiers and the look-behind only save time: each run of characters is tried once.
STRICT_FORMATS = (
    StrictFormat("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: t.contains("@")),
    StrictFormat("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_digits, lambda m: m.rlike(_OCTETS)),
    StrictFormat("card", r"[0-9](?:[ -]?[0-9])++", _has_digits, lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))),
    StrictFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: t.contains("+"), lambda m: F.length(_digits(m)).between(8, 15)),
)
#: Candidate generators (kind, pattern, needs): recall matters here, not precision.
GENERATORS = (
    (
        "email", rf"(?:\G|(?<![^\s@<>,;]))(?:(?!{_AT})[^\s@<>,;])++\s?(?:@|{_AT})\s?[^\s@<>,;]++(?:\s?{_DOT}\s?[^\s@<>,;]++)*+",
        lambda t: t.rlike(f"@|{_AT}"),
    ),
    ("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])", _has_digits),
    ("phone", r"\+?(?<![0-9])[0-9(](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])", _has_digits),
    (
        "ip", rf"(?<![0-9A-Za-z:])(?:(?:{_HEX}:){{1,7}}(?::{_HEX}){{1,7}}|(?:{_HEX}:){{3,7}}{_HEX})(?![0-9A-Za-z:])"
        r"|(?<![0-9])[0-9]{1,3}(?:[. ]{1,2}[0-9]{1,3}){3}(?![0-9])", _has_digits,
    ),
)


def _strict(form: StrictFormat, text: Column) -> Column:
    return F.when(form.needs(text), F.filter(matches(text, form.kind, form.pattern), lambda m: form.valid(m["text"]))).otherwise(no_spans())


def strict_spans(text: Column) -> Column:
    """Spans of all strict formats, by kind in the order of :data:`STRICT_FORMATS`, then start.

    Per kind the leftmost, non-overlapping matches count, and those failing the check are
    dropped.  None for a NULL text.
    """
    return F.concat(*(_strict(form, text) for form in STRICT_FORMATS))


def candidate_spans(text: Column) -> Column:
    """Everything the generators propose; candidates of different kinds may overlap."""
    return F.concat(*(F.when(needs(text), matches(text, kind, pattern)).otherwise(no_spans()) for kind, pattern, needs in GENERATORS))


def _features(span: Column, text: Column) -> Column:
    """Format and context of a candidate, as numbers."""
    own = span["text"]
    after = F.substring(text, span["stop"] + 1, 3)
    before = F.lower(F.substring(text, F.greatest(span["start"] - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(_CONTEXT_CHARS))))

    def count(pattern: str) -> Column:
        return F.length(own) - F.length(F.regexp_replace(own, pattern, ""))

    def group(pattern: str) -> Column:
        return F.length(F.regexp_extract(own, pattern, 1))

    numbers = [
        F.length(own), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("-"), count("[ ()]"), count(":"), count("@"),
        own.startswith("+").cast("int"), count("/"), group("([0-9]+)"), group("([0-9]+)[^0-9]*$"), group("^[^0-9]*[0-9]+[^0-9]+([0-9]+)"),
        F.size(F.regexp_extract_all(own, F.lit("[0-9]+"), F.lit(0))),
        (F.length(_digits(own)).between(13, 19) & F.call_function("luhn_check", _digits(own))).cast("int"),
        F.regexp_replace(own, "[. ]+", ".").rlike(_OCTETS).cast("int"), own.rlike("::|^(?:[^:]+:){7}").cast("int"),
        own.rlike(rf"(?:\.|{_DOT}\s?)[A-Za-z]{{2,}}[^0-9A-Za-z]*$").cast("int"), own.rlike(r"\s@\S").cast("int"),
        after.rlike("^[ ():./-]{0,2}[0-9]").cast("int"), after.rlike("^[0-9A-Za-z_]").cast("int"),
        own.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])").cast("int"), own.rlike(r"^[0-9]{1,3}(?:[. ][0-9]{3})+$").cast("int"),
        own.rlike(r"^(?:0|\()").cast("int"), own.rlike("^97[89]-").cast("int"),
        own.rlike(r"(?<![0-9])[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$").cast("int"),
        before.rlike(r"mail|contact|write").cast("int"), before.rlike(r"tel|phone|call|fax|mobile").cast("int"),
        before.rlike(r"card|visa|pay").cast("int"), before.rlike(r"[=:#/\"'_-]$").cast("int"), before.rlike(r"[0-9a-z]$").cast("int"),
        before.rlike(r"[0-9][ ():./-]{0,2}$").cast("int"),
    ]
    return F.array(*(n.cast("double") for n in numbers))


#: A leaf's value, or (feature, cut, tree up to the cut, tree above it).
Tree = float | tuple[int, float, "Tree", "Tree"]


def _tree(node) -> Tree:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _value(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, cut, low, high = tree
    return F.when(features[feature] <= cut, _value(low, features)).otherwise(_value(high, features))


@dataclass(frozen=True)
class CandidateModel:
    """Weighted trees, and the margin from which on a candidate is accepted."""

    trees: tuple[tuple[float, Tree], ...]
    threshold: float = 0.0

    def margin(self, features: Column) -> Column:
        return sum((weight * _value(tree, features) for weight, tree in self.trees), F.lit(0.0))


def _made_values(rng: random.Random) -> list[tuple[str | None, str, str]]:
    """Made-up values as (kind, words before, value); the kind is None for harmless look-alikes."""

    def number(digits: int) -> str:
        return str(rng.randrange(10 ** (digits - 1), 10**digits))

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))

    def card(wrong: int) -> str:
        digits = [int(d) for d in number(15)]
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[::2]) + sum(digits[1::2])
        return "".join(map(str, digits)) + str((wrong - doubled) % 10)

    def fours(digits: str, by: str) -> str:
        return by.join(digits[i : i + 4] for i in range(0, 16, 4))

    def hexes(groups: int) -> str:
        return ":".join(f"{rng.randrange(1, 1 << rng.choice((8, 16, 16))):x}" for _ in range(groups))

    by, year, month, day = rng.choice("-. "), rng.randint(1900, 2039), rng.randint(1, 12), rng.randint(1, 28)
    call = rng.choice(("phone ", "tel. ", "call ", "mobile: ", "fax "))
    item = rng.choice(("", "", "order ", "no. ", "id=", "#"))
    name, host = rng.choice((word(), f"{word()}.{word()}", f"{word()}{number(2)}")), rng.choice((word(), f"{word()}.{word()}"))
    at, top = rng.choice((" (at) ", "(at)", " [at] ", "[at]", " @ ")), rng.choice(("com", "org", "net", "de", "info"))
    area, middle, last = number(3), number(3), number(4)
    lead = rng.choice(("", "", call))
    personal = [
        ("phone", lead, f"({area}) {middle}-{last}"), ("phone", lead, by.join((area, middle, last))),
        ("phone", lead, by.join(("1", area, middle, last))), ("phone", lead, f"00{number(2)} {number(2)} {last} {number(4)}"),
        ("phone", lead, f"0{number(rng.randint(2, 4))}{rng.choice('/- ')}{number(rng.randint(6, 8))}"),
        ("phone", lead, by.join(["0" + number(1), *(number(2) for _ in range(4))])),
        ("phone", call, number(rng.randint(9, 12))), ("phone", call, f"{middle}-{last}"),
        ("email", "", f"{name}{at}{host}.{top}"), ("email", "", f"{name}{at}{host}{rng.choice((' (dot) ', '(dot)', ' [dot] '))}{top}"),
        ("card", "", fours(card(0), ".")), ("ip", "", hexes(8)), ("ip", "", f"{hexes(rng.randint(1, 4))}::{hexes(rng.randint(1, 3))}"),
        ("ip", "", ". ".join(str(rng.randrange(256)) for _ in range(4))),
    ]
    harmless = [
        (item, number(rng.randint(7, 15))), (item, "0" + number(rng.randint(7, 14))), ("", f"{year}-{month:02}-{day:02}"),
        ("", f"{year}-{month:02}-{day:02} {day:02}:{month:02}:{day:02}"), ("", f"{day:02}{rng.choice('./')}{month:02}{rng.choice('./')}{year}"),
        ("", f"{year}{rng.choice('-/ ')}{year + rng.randint(1, 9)}"), ("", " ".join(str(year + i) for i in range(rng.randint(2, 5)))),
        ("", rng.choice(". ").join([number(rng.randint(1, 3)), *(f"{rng.randrange(1000):03}" for _ in range(rng.randint(2, 4)))])),
        ("", f"{number(rng.randint(1, 3))}.{number(rng.randint(5, 12))}"), (rng.choice(("", "ISBN ")), f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}"),
        ("", " ".join(number(rng.randint(1, 3)) for _ in range(rng.randint(4, 9)))), ("", f"{word()}{rng.choice(('', '0'))}{number(rng.randint(7, 12))}{word()}"),
        ("", fours(card(rng.randint(1, 9)), rng.choice(("", " ", "-", ".")))), ("", f"{rng.randint(256, 999)}.{number(1)}.{number(2)}.{number(3)}"),
        ("", ":".join(f"{rng.randrange(256):02x}" for _ in range(6))), ("", ":".join(number(rng.randint(1, 2)) for _ in range(4))),
        ("", f"{rng.choice(('bad', 'ad', 'face'))}::{rng.choice(('add', 'be', 'feed'))} {number(1)}"),
        ("", f"{word()}{at}{word()}"), ("", f"{number(2)} @ {number(1)}.{number(2)}"), ("", f"{word()} @{name}"),
    ]
    return personal + [(None, before, value) for before, value in harmless]


def _examples(documents: DataFrame) -> DataFrame:
    """Candidates (fits, kind, features, label) in made-up values that stand between words of documents."""
    at = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.least(F.length("text"), F.lit(1000)) + 1).cast("int")
    around = documents.where("text is not null").select(
        F.xxhash64("doc_id", F.lit("sample")).alias("order"), F.substring(F.col("text"), at + 1, F.lit(2 * _CONTEXT_CHARS)).alias("around")
    )
    places = [row["around"] for row in around.orderBy("order", "around").limit(TRAINING_PLACES).collect()]
    rng, rows = random.Random(1), []
    for i in range(TRAINING_PLACES):
        place = places[i % len(places)] if places else ""
        before, after = place[:_CONTEXT_CHARS], place[_CONTEXT_CHARS:]
        for kind, lead, value in _made_values(rng):
            start = len(before) + 1 + len(lead)
            rows.append((i % 2 == 0, kind, start, start + len(value), f"{before} {lead}{value} {after}"))
    made = documents.sparkSession.createDataFrame(rows, "fits boolean, kind string, start int, stop int, text string")
    text = F.col("text")
    spans = F.filter(candidate_spans(text), lambda s: (s["start"] < F.col("stop")) & (F.col("start") < s["stop"]))
    right = lambda s: s["kind"].eqNullSafe(F.col("kind")) & (s["start"] <= F.col("start")) & (s["stop"] >= F.col("stop"))
    return kept(made.select("fits", F.explode(F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), _features(s, text).alias("features"), right(s).cast("double").alias("label")
    ))).alias("example")).select("fits", "example.*"))


def _fit(rows: DataFrame) -> CandidateModel | None:
    """Trees fitted to the rows with ``fits`` and calibrated on the others; None if no threshold is precise enough."""
    trees = GBTClassifier(featuresCol="vector", maxIter=BOOSTING_ROUNDS, maxDepth=TREE_DEPTH, seed=1)
    model = trees.fit(rows.where("fits").select("label", array_to_vector("features").alias("vector")).coalesce(1))
    fitted = CandidateModel(tuple((float(w), _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)))
    by_margin = rows.where("not fits").groupBy(fitted.margin(F.col("features")).alias("margin")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    threshold, right, total = None, 0.0, 0
    for row in by_margin.orderBy(F.desc("margin")).collect():
        right, total = right + row["right"], total + row["all"]
        if right >= MIN_PRECISION * total:
            threshold = row["margin"]
    return None if threshold is None else replace(fitted, threshold=threshold)


def fit_candidates(documents: DataFrame) -> dict[str, CandidateModel]:
    """For each kind, boosted trees trained at half of the places and calibrated at the other half.

    A kind for which no threshold reaches :data:`MIN_PRECISION` is left out, and no spans are added for it.
    """
    rows = _examples(documents)
    found = {kind: _fit(rows.where(F.col("kind") == kind)) for kind, _, _ in GENERATORS}
    return {kind: model for kind, model in found.items() if model}


def _added(text: Column, strict: Column, models: dict[str, CandidateModel]) -> Column:
    """Accepted candidates that overlap no strict span."""

    def accepted(span: Column) -> Column:
        return let(_features(span, text), lambda features: reduce(Column.__or__, (
            (span["kind"] == kind) & (model.margin(features) >= model.threshold) for kind, model in models.items()
        )))

    return F.filter(F.filter(candidate_spans(text), lambda span: ~overlaps(span, strict)), accepted)


def personal_spans(text: Column, models: dict[str, CandidateModel] | None) -> Column:
    """All spans of personal data in a text, by kind in the order of :data:`STRICT_FORMATS`, then start.

    Strict findings carry ``strict`` true; the models add others.  A NULL text has none.
    """

    def marked(spans: Column, strict: bool) -> Column:
        return F.transform(spans, lambda s: s.withField("strict", F.lit(strict)))

    def both(strict: Column) -> Column:
        return F.concat(marked(strict, True), marked(_added(text, strict, models) if models else no_spans(), False))

    order = F.array(*[F.lit(form.kind) for form in STRICT_FORMATS])
    rank = lambda span: F.array_position(order, span["kind"]).cast("int")
    return F.array_sort(let(strict_spans(text), both), lambda a, b: F.when(a["kind"] == b["kind"], a["start"] - b["start"]).otherwise(rank(a) - rank(b)))


def redact_personal(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    Other columns are unchanged, ``n_chars`` too if there is one.
    """
    models = fit_candidates(documents)
    return documents.withColumn("text", let(personal_spans(F.col("text"), models), lambda spans: redacted(F.col("text"), spans)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: strict findings counted by kind, and all spans listed."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", personal_spans(F.col("text"), fit_candidates(documents)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    rows = found.select("doc_id", "found", strict.alias("certain"))
    return rows.select(
        "doc_id",
        *(F.size(F.filter("certain", _is_kind(form.kind))).cast("long").alias(f"n_{form.kind}") for form in STRICT_FORMATS),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind
