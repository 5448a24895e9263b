"""URL rules, and exact block lists without joins.

A Bloom filter cascade holds the listed keys of a known universe: the first
filter has the listed keys, the second those others that the first one lets
through by mistake, the third the listed keys that the second one catches, and
so on until no mistake is left. Membership of any key of the universe is then
exact, and a lookup is a handful of bit tests in the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

#: Bits for each key, hash functions, and the most bits of one array (16 MB).
KEY_BITS, HASHES, MOST_BITS = 8, 5, 1 << 27


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict``, or null where no rule fits.

    A rule fits its host and all subdomains, if the path starts with its own.
    The one with the longest host and path wins, and among those the first.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        inside = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(inside & path.startswith(rule.path), found))
    return F.coalesce(*fits)


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(HASHES)]


def _part(key: Column, level: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(-1)), F.lit(parts)).cast("int")


class BloomFilter(NamedTuple):
    level: int
    #: Bits of each part; a key belongs to one part.
    size: int
    parts: int
    #: One row for each part, with an array of 64-bit words.
    words: DataFrame

    def may_hold(self, key: Column) -> Column:
        """Whether the filter may hold a key; null where the key is."""

        def holds(part: int) -> Column:
            words = self.words.where(F.col("part") == part).select("words").scalar()
            test = lambda bit: F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
            return reduce(Column.__and__, map(test, _bits(key, self.level, self.size)))

        mine = _part(key, self.level, self.parts)
        return reduce(lambda rest, part: F.when(mine == part, holds(part)).otherwise(rest), range(1, self.parts), holds(0))


def bloom_filter(keys: DataFrame, level: int, count: int) -> BloomFilter:
    """A filter of the column ``key``; its size follows ``count``.

    No array has more than MOST_BITS: more keys are dealt over several arrays,
    so each stays as empty as a small filter.
    """
    parts = -(-max(1, count * KEY_BITS) // MOST_BITS)
    size = 64 * (count * KEY_BITS // parts // 64 + 1)
    bits = keys.select(_part(F.col("key"), level, parts).alias("part"), F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = bits.groupBy("part", F.floor(F.col("bit") / 64).alias("at")).agg(F.bit_or(value).alias("word"))
    number = size // 64
    every = keys.sparkSession.range(parts * number).select(F.floor(F.col("id") / number).cast("int").alias("part"), (F.col("id") % number).alias("at"))
    rows = every.join(words, ["part", "at"], "left").groupBy("part")
    rows = rows.agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0)).alias("word")))).alias("words"))
    return BloomFilter(level, size, parts, stored(rows.select("part", F.col("words.word").alias("words")), "bloom_filter"))


def cascade(universe: DataFrame, listed: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from all others of ``universe``.

    Both have one column, ``key``; null keys and repeated ones are left out.
    """
    inside = stored(listed.where("key is not null").select("key").distinct(), "listed")
    outside = stored(universe.where("key is not null").select("key").distinct().join(inside, "key", "left_anti"), "unlisted")
    filters: list[BloomFilter] = []
    while count := inside.count():
        filters.append(bloom_filter(inside, len(filters), count))
        inside, outside = stored(outside.where(filters[-1].may_hold(F.col("key"))), "mistakes"), inside
    return filters


def is_listed(key: Column, filters: Sequence[BloomFilter]) -> Column:
    """Whether a key of the universe is listed; false for null."""
    return F.coalesce(reduce(lambda deeper, level: level.may_hold(key) & ~deeper, reversed(filters), F.lit(False)), F.lit(False))


def verdicts(pages: DataFrame, rules: Sequence[Rule], filters: Sequence[BloomFilter], id: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict): one row for each row of ``pages``.

    The longest rule that fits decides; where none fits, hosts on the list are
    blocked and others allowed. Null urls and those without ``://`` have an
    empty host and path, and are allowed unless the empty host is listed.
    """
    parts = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    listed = F.when(is_listed(F.col("host"), filters), "block").otherwise("allow")
    return parts.select(F.col("id").alias(id), "host", "path", "found.rule", F.coalesce("found.verdict", listed).alias("verdict"))
