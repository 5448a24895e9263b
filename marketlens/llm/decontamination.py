"""Documents that contain benchmark questions, also with other numbers, names or units.

Numbers, names and units are replaced with a placeholder for their kind, which
turns a question into a template. Runs of template tokens are hashed and joined
between benchmark and documents. Where most runs of an item are close together
in a document, the replaced values are compared: each value of the item must
stand for one value in the document throughout. Names are known by their
capitals, so runs of plain lower-case words are joined too. Where common nouns
have capitals as well, as in German, capitals don't make a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.operators.joins import broadcast_if_small

UNITS = (
    "mm cm m km inch inches foot feet mile miles mg g kg lb lbs oz ton tons ml l liters litres gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros pound pounds degree degrees mph"
).split()
#: Marks the words of a name; several in a row are one token.
NAME = "†"
#: Words for each capitalised one, at least, in a text whose capitals make names.
WORDS_PER_NAME = 6
BETWEEN_WORDS = r"(?:[^\p{L}\p{N}_.," + NAME + r"]|[.,](?!\p{N}))+"


def with_tokens(rows: DataFrame, text: str, tokens: str) -> DataFrame:
    """``rows`` with a column of the lower-case words and numbers of ``text``, names marked.

    A name is a run of capitalised words inside a sentence, joined to one token.
    """
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll},;] )", NAME)
    names, gaps = F.length(marked) - F.length(text), F.length(text) - F.length(F.replace(F.col(text), F.lit(" ")))
    marked = F.when(names * WORDS_PER_NAME <= gaps + WORDS_PER_NAME, marked).otherwise(F.col(text))
    joined = F.regexp_replace(tokens, f" (?={NAME})(?<={NAME}" + r"\p{L}{1,60} )", "_")
    joined = F.when(F.contains(tokens, F.lit(NAME)), joined).otherwise(F.col(tokens))
    split = F.split(F.lower(joined), BETWEEN_WORDS)
    return rows.withColumn(tokens, marked).withColumn(tokens, F.array_remove(split, ""))


def placeholder(x: Column, before: Column) -> Column:
    """A sign for a number, a name or a unit after a number; null for other tokens."""
    number = lambda token: token < ":"  # digits sort before the colon, and letters after it
    return F.when(number(x), "#").when(x.startswith(NAME), NAME).when(number(before) & x.isin(UNITS), "%")


def _windows(rows: DataFrame, size: int) -> DataFrame:
    """(id, plain, at, window): a hash of every run of ``size`` template tokens, and of plain words; fewer are one run."""
    template = F.transform("words", lambda x, i: F.xxhash64(F.coalesce(placeholder(x, F.get("words", i - 1)), x)))
    template = with_tokens(rows, "text", "words").select("id", F.lit(False).alias("plain"), template.alias("words"))
    plain = F.transform(F.array_remove(F.split(F.lower("text"), BETWEEN_WORDS), ""), lambda x: F.xxhash64(x))
    hashed = template.union(rows.select("id", F.lit(True), plain))
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(size))),
    )
    return hashed.select("id", "plain", F.posexplode(F.when(F.size("words") > 0, runs)).alias("at", "window"))


def _aligned(size: int) -> Column:
    """For each of the item's ``words``, the one of ``doc_words`` that a shared run puts in its place; null without one."""
    best = F.reverse(F.array_sort("near"))  # a run that fits several places belongs where most runs are
    start = lambda i: F.get(F.filter(best, lambda x: F.exists(x["runs"], lambda at: (at <= i) & (at > i - size))), F.lit(0))["start"]
    place = lambda i: start(i) + i
    return F.transform("words", lambda x, i: F.when(place(i) >= 0, F.get("doc_words", place(i))))


def _consistent(item: str, part: str) -> Column:
    """Whether each replaced value of the item stands for one value of the document's part."""

    def slot(x: Column, i: Column) -> Column:
        other = F.get(part, i)
        alike = placeholder(x, F.get(item, i - 1)) == placeholder(other, F.get(part, i - 1))
        return F.when(alike, F.struct(x.alias("item"), other.alias("document")))

    slots = F.array_distinct(F.filter(F.transform(item, slot), lambda x: x.isNotNull()))
    return F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda x: x["item"])))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """(id, item, start, share): each place where a document holds a benchmark item.

    ``share`` is the part of the item's runs of ``size`` tokens that the
    document has near word ``start``; it is ``threshold`` or more. Words may
    be put in or left out: runs count together while they are shifted by no
    more than the item's length. Items of fewer than ``size`` tokens are found
    only in documents that consist of them. Null and empty texts hold nothing,
    and rows without an id are left out. Repeated rows are counted once. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null").distinct()
    wanted = _windows(items, size).toDF("item", "plain", "item_at", "window")
    wanted = stored(wanted.join(wanted.groupBy("item", "plain").agg(F.countDistinct("item_at").alias("windows")), ["item", "plain"]), "templates")
    hits = _windows(docs, size).join(broadcast_if_small(wanted), ["plain", "window"])
    places = hits.groupBy("id", "item", "plain", "windows", (F.col("at") - F.col("item_at")).alias("start"))
    places = places.agg(F.collect_set("item_at").alias("runs")).withColumn("found", F.size("runs"))
    near = W.partitionBy("id", "item", "plain").orderBy(F.col("start") / F.col("windows")).rangeBetween(-1, 1)
    places = places.withColumn("near", F.collect_list(F.struct("found", "start", "runs")).over(near))
    share = F.size(F.array_distinct(F.flatten("near.runs"))) / F.col("windows")
    places = stored(places.withColumn("share", share).where(F.col("share") >= threshold), "places")
    texts = docs.select(F.col("id").alias("doc"), F.col("text").alias("doc_text"))
    texts = texts.join(broadcast_if_small(places.select(F.col("id").alias("doc")).distinct()), "doc", "left_semi")
    both = places.where("not plain").join(with_tokens(items.toDF("item", "item_text"), "item_text", "words"), "item")
    both = with_tokens(both.join(texts, F.col("id") == F.col("doc")), "doc_text", "doc_words")
    both = both.withColumn("part", _aligned(size)).where(_consistent("words", "part"))
    more = F.transform(F.slice("doc_words", 1, F.greatest("start", F.lit(0))), lambda x: F.greatest(F.length(x) - F.length(F.replace(x, F.lit(NAME))) - 1, F.lit(0)))
    start = F.col("start") + F.aggregate(more, F.lit(0), lambda a, b: a + b)  # a name's words count one by one
    found = both.select("id", "item", start.alias("start"), "share", "found", "windows")
    found = found.union(places.where("plain").select("id", "item", "start", "share", "found", "windows"))
    near = W.partitionBy("id", "item").orderBy(F.col("start") / F.col("windows")).rangeBetween(-1, 1)
    rank = F.struct("share", "found", -F.col("start"))
    found = found.withColumn("best", F.max(rank).over(near)).where(F.col("best") == rank)
    return found.select(F.col("id").alias(id), F.col("item").alias(item), "start", "share").distinct()
