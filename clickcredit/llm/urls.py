"""URL filtering by host-and-path rules and a list of unwanted canonical URLs.

All entries, rules and listed URLs alike, go into one blocked Bloom filter: a key's bits
lie in a single 64-bit block.  Each URL is looked up under every host suffix and path
prefix that an entry could have; the few keys that pass are joined with the exact
entries, which removes false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import broadcast_if_small, kept, read_table

#: (host, start of the path, verdict); a rule covers the host's subdomains too.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words in host names that put a page's URL on the list of unwanted ones.
UNWANTED_HOSTS = r"(^|[.-])(adult|ads|bets|casino|pills|spam)([.-]|$)"
KEYS_PER_BLOCK = 4
#: At most so many blocks (32 MB); beyond, more false positives reach the exact join.
MAX_BLOCKS = 1 << 22
_BITS_PER_KEY = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for NULL or a URL without ``://``."""
    rest = F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "?", 1)
    rest = F.substring_index(rest, "#", 1)
    host = F.substring_index(rest, "/", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")),
        F.coalesce(F.substring(rest, F.length(host) + 1, F.length(rest)), F.lit("")),
    )


def canonical_url(host: Column, path: Column) -> tuple[Column, Column]:
    """Host without ``www.`` or ``m.``, and path without ``.html`` and closing slashes."""
    return F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?)?/*$", "")


def _key(kind: str, host: Column, path: Column) -> Column:
    return F.xxhash64(F.lit(kind), host, path)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key in its block, by six bits of the key each."""
    bits = [F.expr(f"shiftleft(1L, {i})") for i in range(64)]
    table = F.array(*bits)
    chosen = [table[F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")] for i in range(_BITS_PER_KEY)]
    mask = chosen[0]
    for bit in chosen[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


class BloomFilter:
    """Blocks of 64 bits, filled by Spark and broadcast as one array."""

    def __init__(self, keys: DataFrame):
        spark = keys.sparkSession
        self.blocks = min(max(keys.count() // KEYS_PER_BLOCK, 1), MAX_BLOCKS)
        filled = keys.groupBy(_block(F.col("key"), self.blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits")).toPandas()
        bits = np.zeros(self.blocks, np.int64)
        bits[filled["block"]] = filled["bits"]
        self.bits = spark.sparkContext.broadcast(bits)

    def may_hold(self, key: Column) -> Column:
        """False only for keys that are not in the filter."""
        bits = self.bits

        @F.pandas_udf("boolean")
        def passes(block: pd.Series, mask: pd.Series) -> pd.Series:
            return pd.Series(bits.value[block] & mask == mask)

        return passes(_block(key, self.blocks), _mask(key))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Verdict on each page's URL: (page_id, host, path, rule, verdict), one row for each input row.

    ``listed`` has columns host and path of unwanted canonical URLs.  The longest rule whose
    host is the URL's or a parent of it, and whose path starts the URL's, decides; without
    one, listed URLs are blocked and others allowed.  A URL without a host has no rule and is
    allowed unless the empty URL is listed.
    """
    spark = pages.sparkSession
    given = spark.createDataFrame([(h, p, h + p, v) for h, p, v in rules], "host string, path string, rule string, verdict string")
    entries = kept(
        given.select(_key("rule", F.col("host"), F.col("path")).alias("key"), "host", "path", "rule", "verdict").union(
            listed.distinct().select(_key("url", F.col("host"), F.col("path")), "host", "path", F.lit(None).cast("string"), F.lit("block"))
        )
    )
    host, path = host_and_path(F.col("url"))
    urls = kept(pages.select("url").distinct().select("url", host.alias("host"), path.alias("path")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for _, p, _ in rules})])
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    by_rule = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _lookup("rule", h, p))))
    by_url = F.array(_lookup("url", *canonical_url(F.col("host"), F.col("path"))))
    keys = urls.select("url", F.explode(F.concat(by_rule, by_url)).alias("k")).select("url", "k.*")
    hits = keys.where(BloomFilter(entries.select("key")).may_hold(F.col("key"))).join(entries, ["key", "host", "path"])
    best = kept(hits.groupBy("url").agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)).alias("size"), "rule", "verdict")).alias("best")))
    judged = kept(
        urls.join(best, "url", "left")
        .select("url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
    )
    return (
        pages.select("page_id", "url").alias("page")
        .join(broadcast_if_small(judged).alias("judged"), F.expr("page.url <=> judged.url"), "left")
        .select("page_id", "host", "path", "rule", "verdict")
    )


def _lookup(kind: str, host: Column, path: Column) -> Column:
    return F.struct(_key(kind, host, path).alias("key"), host.alias("host"), path.alias("path"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page, against the URLs of all pages on hosts with an unwanted word."""
    pages = read_table(spark, folder, "pages")
    host, path = host_and_path(F.col("url"))
    canonical = canonical_url(F.col("host"), F.col("path"))
    listed = pages.select(host.alias("host"), path.alias("path")).where(F.col("host").rlike(UNWANTED_HOSTS))
    return judge_urls(pages, listed.select(canonical[0].alias("host"), canonical[1].alias("path")))
