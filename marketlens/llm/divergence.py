"""How far the sources of a corpus differ in the words they use.

Counts of terms by source are a large and mostly empty matrix. For each block
of its columns the non-empty cells lie in a quadtree (a k²-tree): every node
says whether its quadrant holds anything. The sources are compared pairwise by
walking the tree in two rows at once. Where both quadrants are empty, all
their cells have one known value each, so they are priced by their number;
only cells that one of the two sources fills are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.hashing import content, pieces
from marketlens.llm.tables import stored
from marketlens.operators.joins import broadcast_if_small

#: Shares are whole billionths.
SCALE = 1_000_000_000
#: What is added to every count.
PRIOR = 5
#: Filled cells that are compared in one task.
BLOCK_CELLS = 1 << 18
#: Quadrants of two sources that are looked at together.
STEP = 1 << 20

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, and the text that each is in.

    A term is a run of ASCII letters and any other characters beyond ASCII,
    with A-Z lower-cased.
    """
    data, bounds = content(texts)
    inside = LETTER[data]
    begins = inside & ~np.r_[False, inside[:-1]]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    begins[starts] = inside[starts]
    ends = np.r_[np.cumsum(inside)[begins] - 1, inside.sum()].astype(np.int32)
    found = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]]))
    return found.dictionary_encode(), np.searchsorted(bounds, np.flatnonzero(begins), "right") - 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): how often and in how many documents of this part each term is."""
    for batch in batches:
        for part, texts in pieces(batch, batch["text"]):
            found, owner = terms(texts)
            size = max(1, len(found.dictionary))
            in_text, n = np.unique(owner * size + found.indices.to_numpy(), return_counts=True)
            group = pc.struct_field(part["group"], "lang"), pc.struct_field(part["group"], "source")
            lang, source = (x.dictionary_encode() for x in group)
            number = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            key, at = np.unique(number[in_text // size] * size + in_text % size, return_inverse=True)
            group, term = key // size, key % size
            columns = [
                lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
                source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
                found.dictionary.take(pa.array(term)),
                pa.array(np.bincount(at, n, len(key)).astype(np.int64)),
                pa.array(np.bincount(at, minlength=len(key)).astype(np.int64)),
            ]
            yield pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])


def quadtree(rows: np.ndarray, columns: np.ndarray, depth: int) -> list[np.ndarray]:
    """The non-empty quadrants of each level from the root, as sorted row * 2 ** 32 + column."""
    return [np.unique(((rows >> (depth - level)) << 32) + (columns >> (depth - level))) for level in range(depth + 1)]


def gaps(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, width: int) -> np.ndarray:
    """For each two rows of a sparse matrix, the summed absolute difference over all ``width`` columns.

    Row ``i`` has ``empty[i]`` wherever no cell is given. The result is filled above the diagonal.
    """
    height = len(empty)
    depth = int(max(height, width, 1) - 1).bit_length()
    tree = quadtree(rows, columns, depth)
    order = np.argsort((rows << 32) + columns)
    values = values[order]

    def holds(level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (row << 32) + column
        at = np.minimum(np.searchsorted(tree[level], key), max(0, len(tree[level]) - 1))
        return (tree[level][at] == key if len(tree[level]) else np.zeros(len(key), bool)), at

    shared = np.zeros((height, height), np.int64)  # columns that both rows leave empty
    total = np.zeros((height, height), np.int64)
    waiting = [(0, *(np.zeros(1, np.int64) for _ in range(3)))] if width else []
    while waiting:
        level, one, two, column = waiting.pop()
        if len(one) > STEP:
            half = len(one) // 2
            waiting += [(level, one[:half], two[:half], column[:half]), (level, one[half:], two[half:], column[half:])]
            continue
        size = 1 << (depth - level)
        (in_one, at_one), (in_two, at_two) = holds(level, one, column), holds(level, two, column)
        none = ~(in_one | in_two)
        if none.any():
            blocks = -(-height // size)
            columns_here = np.minimum(width - column[none] * size, size)
            both = np.bincount(one[none] * blocks + two[none], columns_here, blocks * blocks).astype(np.int64).reshape(blocks, blocks)
            number = np.arange(height) // size
            shared += both[number[:, None], number]
        one, two, column, in_one, in_two, at_one, at_two = (x[~none] for x in (one, two, column, in_one, in_two, at_one, at_two))
        if level == depth:
            left = np.where(in_one, values[at_one] if len(values) else 0, empty[one])
            right = np.where(in_two, values[at_two] if len(values) else 0, empty[two])
            np.add.at(total, (one, two), np.abs(left - right))
            continue
        quarter = np.arange(8)
        one, two, column = ((x[:, None] * 2 + (quarter >> i & 1)).reshape(-1) for i, x in enumerate((one, two, column)))
        size //= 2
        real = (one <= two) & (two * size < height) & (column * size < width)
        waiting.append((level + 1, one[real], two[real], column[real]))
    return np.triu(total + shared * np.abs(empty[:, None] - empty), 1)


def _compared(block: pa.Table) -> pa.Table:
    """(lang, source, other, value) of each two sources over the terms of one block."""
    sources = block.filter(pc.is_null(block["term"])).sort_by("source")
    cells = block.filter(pc.is_valid(block["term"])).combine_chunks()
    names = sources["source"].combine_chunks()
    term = pc.dictionary_encode(cells["term"].combine_chunks())
    row = pc.index_in(cells["source"], names).to_numpy().astype(np.int64)
    values = gaps(row, term.indices.to_numpy().astype(np.int64), cells["p"].to_numpy(), sources["p"].to_numpy(), len(term.dictionary))
    one, two = np.triu_indices(len(names), 1)
    lang = pa.repeat(block["lang"][0], len(one))
    return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(two)), pa.array(values[one, two])], ["lang", "source", "other", "value"])


def _share(count: Column | str, total: Column | str, kept: Column | str) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * kept)), exactly."""
    exact = lambda x: (F.col(x) if isinstance(x, str) else x).cast("decimal(25,0)")
    part, whole = (exact(count) + PRIOR) * F.lit(SCALE).cast("decimal(10,0)"), exact(total) + exact(kept) * PRIOR
    return F.when(whole == 0, 0).otherwise(((part - part % whole) / F.when(whole != 0, whole)).cast("long") + 1)


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 30, most: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from others'.

    A language keeps the terms that ``least`` or more of its documents have. A
    source's share of a term is counted in whole billionths, after adding PRIOR
    to each count, so that unseen terms have one too.

    * Part ``pair``: for each other source of the language, the sum of all
      differences between the shares of the two; greatest first.
    * Part ``term``: the ``most`` terms that the source uses more than its
      language does, and by how much.

    Null texts, languages and sources count as empty. Sources without terms
    are compared like others; without any kept term all differences are 0.
    Equal values are ordered by item. Repeated rows count each. Other columns
    are ignored.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(F.struct(name(lang).alias("lang"), name(source).alias("source")).alias("group"), name(text).alias("text"))
    counts = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    kept = stored(kept, "kept_terms")
    cells = stored(counts.drop("docs").join(broadcast_if_small(kept), ["lang", "term"]), "cells")

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    groups = docs.select("group.*").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(F.sum("total").alias("all_total"), F.sum("cells").alias("all_cells"), F.count("*").alias("sources"))
    langs = langs.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0)
    blocks = F.ceil(F.col("all_cells") / F.greatest(F.lit(BLOCK_CELLS), F.col("sources") * F.col("sources")))
    groups = stored(groups.join(langs.withColumn("blocks", F.greatest(F.lit(1), blocks)), "lang"), "sources")

    cells = cells.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("p", _share("n", "total", "kept"))
    every = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total", "kept").alias("p"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = cells.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")).union(every)
    pairs = dealt.groupBy("lang", "block").applyInArrow(_compared, "lang string, source string, other string, value long")
    pairs = pairs.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", F.inline(sides), "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    more = (F.col("p") - _share("all_n", "all_total", "kept")).alias("value")
    words = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more).where("value > 0")
    order = W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(words).where(F.col("rank") <= most))
