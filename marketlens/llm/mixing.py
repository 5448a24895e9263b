"""Mixing sources to target weights.

The corpus is a tree, for example domain, language, source. A token budget runs
down from the root: the children of a node share its budget by weight. A child
that has too little text gives the rest to its siblings; only what a whole
branch cannot use goes to the branches beside it. Each leaf then reads its
documents in a seeded order, as often as its budget allows, and stops inside
the last epoch where the budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.operators.joins import broadcast_if_small

#: Documents that are put in order together at the end of a leaf's last epoch.
BIN = 1000


def token_count(text: Column) -> Column:
    """Words between spaces; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\r\n\v\f"))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"\s+"))).otherwise(0).cast("long")


def _weight(value: Column, weights: Mapping[str, float]) -> Column:
    """The weight of a node among its siblings; 1 for those not named, if none is."""
    found = F.lit(0.0 if weights else 1.0)
    for name, weight in weights.items():
        found = F.when(value == name, float(weight)).otherwise(found)
    return found


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with each leaf's ``budget`` in tokens.

    Siblings that cannot use their share are filled up, and the others divide
    what is left by weight. Leaves without a weight, or below a node without
    one, are left out: no text of theirs can take up any budget.
    """
    shares = None
    for level in levels:
        leaves = leaves.where(_weight(F.col(level), weights.get(level, {})) > 0)
    for depth, level in enumerate(levels, 1):
        above, here = list(levels[: depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*here).agg((F.sum("tokens") * epochs).alias("room"))
        nodes = nodes.withColumn("weight", _weight(F.col(level), weights.get(level, {})))
        nodes = nodes.join(shares, above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        siblings = W.partitionBy(*above).orderBy(F.expr("room / nullif(weight, 0)").asc_nulls_last(), level)
        before = F.coalesce(F.sum("room").over(siblings.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(siblings.rowsBetween(0, W.unboundedFollowing))
        # The amount for each unit of weight is greatest where the children before are full and the rest are not.
        nodes = nodes.withColumn("unit", F.try_divide(F.col("budget") - before, rest))
        nodes = nodes.withColumn("unit", F.max("unit").over(W.partitionBy(*above)))
        shares = nodes.select(*here, F.coalesce(F.least("room", F.col("unit") * F.col("weight")), F.lit(0.0)).alias("budget"))
    return leaves.join(shares, list(levels))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    id: str = "doc_id",
    text: str = "text",
    budget: float | None = None,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The chosen rows of ``docs``, with the ``epoch`` (from 0) that each is read in.

    ``levels`` names the levels of the tree from the top, with the column of
    each; null is a value like any other, shown as an empty name. ``weights``
    holds weights by level and value: at a level with weights, values without
    one get nothing; at other levels siblings weigh the same. ``budget`` is in
    tokens, by default as many as the corpus has; no row is read more than
    ``epochs`` times. Documents without words take up no budget and are left
    out. Repeated rows are chosen or left together. If ``docs`` has a column
    ``epoch``, the new one gets an underscore.
    """
    plan, epoch = "plan", "epoch"
    while plan.lower() in map(str.lower, docs.columns):
        plan += "_"
    while epoch.lower() in map(str.lower, docs.columns):
        epoch += "_"
    names = list(levels)
    path = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]
    node = F.array(*path)
    sizes = docs.select(*path, F.col(id).alias("id"), token_count(F.col(text)).alias("tokens")).where("tokens > 0")
    sizes = stored(sizes, "token_counts")

    leaves = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "leaves")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = budgets(leaves, names, weights, budget, epochs)
    full = F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(epochs))
    leaves = leaves.withColumns({"full": full, "rest": F.col("budget") - full * F.col("tokens"), "bins": F.ceil(F.col("documents") / BIN)})
    leaves = stored(leaves.select(F.array(*names).alias("node"), "full", "rest", "bins"), "budgets")

    def place(key: Column, leaf: Column) -> Column:
        """A document's place in the order of the leaf's last epoch, from 0 to 2 ** 31."""
        return F.pmod(F.xxhash64(key, F.lit(seed), leaf), F.lit(1 << 31))

    def bin_of(key: Column, leaf: Column, bins: Column) -> Column:
        return F.floor(place(key, leaf) * bins / (1 << 31))

    # The last epoch ends in one bin of its leaf: those before are read whole, and only this one is sorted.
    binned = sizes.withColumn("node", F.array(*names)).join(broadcast_if_small(leaves), "node")
    binned = binned.groupBy("node", "rest", bin_of(F.col("id"), F.col("full"), F.col("bins")).alias("bin")).agg(F.sum("tokens").alias("tokens"))
    binned = binned.withColumn("upto", F.sum("tokens").over(W.partitionBy("node").orderBy("bin")))
    last = binned.where("upto > rest").groupBy("node").agg(F.min("bin").alias("last"), F.min_by(F.col("rest") - F.col("upto") + F.col("tokens"), "bin").alias("left"))
    ends = leaves.join(last, "node", "left").select(F.struct("node", "full", "bins", F.coalesce("last", "bins").alias("last"), "left").alias(plan))
    ends = broadcast_if_small(stored(ends, "ends"))

    # Only ids and sizes are sorted; texts are read once, where they lie.
    at = lambda key: bin_of(key, F.col(f"{plan}.full"), F.col(f"{plan}.bins"))
    order = W.partitionBy(f"{plan}.node").orderBy(place(F.col("id"), F.col(f"{plan}.full")), "id")
    sorted_part = sizes.join(ends, F.array(*names) == F.col(f"{plan}.node")).where(at(F.col("id")) == F.col(f"{plan}.last"))
    sorted_part = sorted_part.withColumn("upto", F.sum("tokens").over(order) - F.col("tokens") / 2)
    fits = sorted_part.where(F.col("upto") <= F.col(f"{plan}.left")).select(F.col("id").alias(f"{plan}_id")).distinct()
    fits = broadcast_if_small(stored(fits, "last_documents"))

    known = docs.where(docs[text].rlike(r"\S")).join(ends, node == F.col(f"{plan}.node")).join(fits, docs[id] == fits[f"{plan}_id"], "left")
    again = (at(docs[id]) < F.col(f"{plan}.last")) | ((at(docs[id]) == F.col(f"{plan}.last")) & fits[f"{plan}_id"].isNotNull())
    reads = (F.col(f"{plan}.full") + again.cast("int")).cast("int")
    return known.where(reads > 0).select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(0), reads - 1)).alias(epoch))
