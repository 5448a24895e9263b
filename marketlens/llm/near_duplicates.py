"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its word runs ("shingles"), and two documents
are near duplicates when their multisets overlap: the sum of the smaller
counts over the sum of the larger ones reaches the threshold.

Signatures follow BagMinHash (Ertl, 2018). Each shingle owns a hierarchy of
Poisson processes, one for each dyadic range of its count (up to 1, 2, 4, 8,
...). A point of a process has a time, a signature component and a height in
its range; a document takes the points below its own count, and keeps the
earliest time of each component. Two documents then agree in a component with
a probability equal to their overlap. Points come in order of time, so a
process stops as soon as it is later than every component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.hashing import U64, content, folded, mix, pieces, shingles, words
from marketlens.llm.tables import only, stored
from marketlens.operators.joins import broadcast_if_small

#: 25 bands of 5 components: of the pairs at a similarity of 0.8, one in 20,000 shares no band.
BANDS, ROWS = 25, 5
#: Partners of one document that are compared in one place.
PARTNERS = 1000
#: Counters of how common shingles are; a power of 2.
COUNTERS = 1 << 22
#: Of the documents with one shingle, how many of either side are compared in one place.
BLOCK = 1000
#: Bits of a parity; a power of 2.
BITS = 1024


def multisets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, count) of all texts, sorted by text and shingle."""
    runs, owner = shingles(words(texts), size)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])]) if len(runs) else order
    return owner[first], runs[first], np.diff(np.r_[first, len(runs)])


def signatures(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int, length: int) -> np.ndarray:
    """One row of ``length`` times for each text; infinite where a text has no items."""
    times = np.full((texts, length), np.inf)
    flat = times.reshape(-1)
    level, low = 0, 0
    while (among := np.flatnonzero(counts > low)).size:
        height = max(1, low)  # the ranges are 0-1, 1-2, 2-4, 4-8, ...
        seed = mix(items[among] + mix(np.array([level], U64)))
        own, most, now, step = owner[among], counts[among] - low, np.zeros(len(among)), 0
        while len(own):
            step += 1
            draw = mix(seed + mix(np.array([~step], np.int64).view(U64)))
            now = now - np.log(((draw >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (height * length)
            place = mix(draw)
            component = ((place & U64(0xFFFFFFFF)) * U64(length) >> U64(32)).astype(np.int64)
            taken = ((place >> U64(32)) * U64(height) >> U64(32)).astype(np.int64) < most
            np.minimum.at(flat, (own * length + component)[taken], now[taken])
            going = now < times.max(axis=1)[own]
            own, most, now, seed = own[going], most[going], now[going], seed[going]
        level, low = level + 1, max(1, low * 2)
    return times


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of bytes."""
    starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts), pa.py_buffer(rows.tobytes())])


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch.column(1)):
                owner, items, counts = multisets(folded(texts), size)
                times = signatures(owner, items, counts, len(texts), BANDS * ROWS)
                total = np.bincount(owner, counts, len(texts)).astype(np.int64)
                some = total > 0
                bands = np.zeros((len(texts), BANDS), U64)
                for i in range(ROWS):
                    bands = mix(bands + times.view(U64).reshape(len(texts), BANDS, ROWS)[:, :, i])
                bands = mix(bands + np.arange(BANDS, dtype=U64))[some]
                whole = [np.zeros(len(texts), U64) for _ in range(2)]
                for i, sums in enumerate(whole):
                    np.add.at(sums, owner, mix(items + U64(i)) * counts.astype(U64))
                yield pa.record_batch(
                    [
                        part.column(0).filter(pa.array(some)),
                        pa.array(total[some]),
                        *(pa.array(x[some].view(np.int64)) for x in whole),
                        pa.ListArray.from_arrays(np.arange(some.sum() + 1, dtype=np.int32) * BANDS, bands.reshape(-1).view(np.int64)),
                    ],
                    ["id", "total", "whole", "whole2", "bands"],
                )

    return run


def _overlaps(size: int, threshold: float):
    """Keeps the pairs whose multisets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lefts in pieces(batch, batch.column("text")):
                rights = part.column("other_text")
                n = len(lefts)
                owner, items, counts = (np.concatenate(x) for x in zip(multisets(folded(lefts), size), multisets(folded(rights), size)))
                order = np.lexsort((items, owner))
                owner, items, counts = owner[order], items[order], counts[order]
                both = np.flatnonzero((items[1:] == items[:-1]) & (owner[1:] == owner[:-1]))
                shared = np.bincount(owner[both], np.minimum(counts[both], counts[both + 1]), n)
                total = np.bincount(owner, counts, n) - shared
                yield part.select(["id", "other"]).filter(pa.array(shared >= threshold * np.maximum(total, 1)))

    return run


def _buckets(signed: DataFrame) -> DataFrame:
    """(band, low, high, members) of every band that several documents have."""
    banded = signed.select(F.struct("id", "total").alias("one"), F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("one").alias("low"), F.max("one").alias("high"), F.count("*").alias("members"))
    return stored(buckets.where("low.id < high.id"), "buckets")


def _candidates(signed: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """(id, other, members): each member of a band's bucket with its least and its greatest id.

    That is two pairs a member, however large the bucket, and all pairs of up
    to three members. Multisets whose sizes alone rule the threshold out are
    not paired.
    """
    banded = signed.select(F.struct("id", "total").alias("one"), F.explode("bands").alias("band"))
    met = banded.join(broadcast_if_small(buckets), "band")
    pairs = met.select("one", "members", F.explode(F.array("low", "high")).alias("two")).where("one.id != two.id")
    alike = F.least("one.total", "two.total") >= F.greatest("one.total", "two.total") * threshold
    pairs = pairs.where(alike).select(F.greatest("one.id", "two.id").alias("id"), F.least("one.id", "two.id").alias("other"), "members")
    return stored(pairs.groupBy("id", "other").agg(F.max("members").alias("members")), "candidates")


def _crowded(signed: DataFrame, buckets: DataFrame, grouped: DataFrame) -> DataFrame:
    """(id, group): the group so far of documents whose bucket holds more than three and several groups.

    In all other buckets every pair has been compared or is linked already.
    """
    banded = signed.select("id", F.explode("bands").alias("band"))
    banded = banded.join(broadcast_if_small(buckets.where("members > 3").select("band")), "band")
    banded = banded.join(broadcast_if_small(grouped), "id", "left").select("id", "band", F.coalesce("group", "id").alias("group"))
    banded = stored(banded, "large_buckets")
    mixed = banded.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    return stored(banded.join(broadcast_if_small(stored(mixed, "mixed_buckets")), "band", "left_semi").select("id", "group").distinct(), "crowded")


def _counted(size: int):
    """In how many texts the shingles of each counter are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in pieces(batch, batch["text"]):
                np.add.at(number, _counter(multisets(folded(texts), size)[1]), 1)
        some = np.flatnonzero(number)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(number[some])], ["counter", "number"])

    return run


def _counter(items: np.ndarray) -> np.ndarray:
    return (items & U64(COUNTERS - 1)).astype(np.int64)


def parities(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """One row of BITS bits for each text: whether an odd number of its shingles fall on the bit.

    Two rows differ in no more bits than the multisets have shingles that are not shared.
    """
    bits = np.zeros((texts, BITS // 8), np.uint8)
    each = np.repeat(np.arange(len(items)), counts)
    repeat = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (mix(items[each] + mix(repeat.astype(U64))) & U64(BITS - 1)).astype(np.int64)
    np.bitwise_xor.at(bits.reshape(-1), owner[each] * (BITS // 8) + place // 8, (1 << place % 8).astype(np.uint8))
    return bits


def _rarest(size: int, threshold: float, number: np.ndarray):
    """The rarest shingles of each text, of which near duplicates share one.

    With the shingles of all texts in one order, near duplicates have their
    first shared one so early that ``rest``, the shingles from there on, can
    still reach the threshold. In the smaller text it is a ``lead``, earlier still.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                owner, items, counts = multisets(folded(texts), size)
                parity = _binary(parities(owner, items, counts, len(texts)))
                common = number[_counter(items)]
                order = np.lexsort((items, common, owner))
                items, counts, common = items[order], counts[order], common[order]
                total = np.bincount(owner, counts, len(texts)).astype(np.int64)
                rest = np.cumsum(total)[owner] - np.cumsum(counts) + counts
                some = np.flatnonzero((rest >= threshold * total[owner] - 1e-6) & (common > 1))
                own, rest = owner[some], rest[some]
                lead = rest >= 2 * threshold / (1 + threshold) * total[own] - 1e-6
                at = pa.array(own)
                columns = [part["id"].take(at), part["group"].take(at), pa.array(total[own]), parity.take(at), pa.array(items[some].view(np.int64)), pa.array(rest), pa.array(lead)]
                yield pa.record_batch(columns, ["id", "group", "total", "parity", "key", "rest", "lead"])

    return run


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows with a ``cell`` and a side: leads meet all others of their key that are in another group.

    The largest group of a key is never dealt against itself. Each side is cut
    into blocks, and each two blocks meet in a cell of their own.
    """
    groups = rows.groupBy("key", "group").agg(F.count("*").alias("rows"), F.count_if("lead").alias("leads"))
    keys = groups.groupBy("key").agg(F.sum("rows").alias("rows"), F.sum("leads").alias("leads"), F.max(F.struct("rows", "leads", "group")).alias("most"))
    keys = stored(keys.where("leads > 0 and rows > most.rows"), "rare_keys")
    met = rows.join(broadcast_if_small(keys.withColumnsRenamed({"rows": "all_rows", "leads": "all_leads"})), "key")
    inner = F.col("group") == F.col("most.group")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sides = []
    for kind, leads, others, is_lead, is_other in (
        (0, F.col("all_leads") - F.col("most.leads"), F.col("all_rows"), F.col("lead") & ~inner, F.lit(True)),
        (1, F.col("most.leads"), F.col("all_rows") - F.col("most.rows"), F.col("lead") & inner, ~inner),
    ):
        for side, own, other, here in ((0, leads, others, is_lead), (1, others, leads, is_other)):
            side = F.struct(F.lit(kind).alias("kind"), F.lit(side).alias("side"), blocks(own).alias("own"), blocks(other).alias("other"))
            sides.append(F.when(here & (other > 0), side))
    met = met.withColumn("to", F.explode(F.array_compact(F.array(*sides)))).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("to.other") - 1)))
    block = F.pmod(F.xxhash64("id"), F.col("to.own")).cast("int")
    first = F.col("to.side") == 0
    cell = F.xxhash64("key", "to.kind", F.when(first, block).otherwise(F.col("copy")), F.when(first, F.col("copy")).otherwise(block))
    return met.select(cell.alias("cell"), "to.side", "id", "group", "total", "rest", "parity")


def _meeting(threshold: float):
    """Pairs of the two sides of each cell that no bound rules out."""

    def pairs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cell, side, total, rest = (rows[c].to_numpy() for c in ("cell", "side", "total", "rest"))
        group, parity = rows["group"].dictionary_encode().indices.to_numpy(), content(rows["parity"])[0].reshape(-1, BITS // 8).view(U64)
        others = np.flatnonzero(side == 1)
        leads = np.flatnonzero(side == 0)
        low, high = (np.searchsorted(cell[others], cell[leads], where) for where in ("left", "right"))
        ends = np.cumsum(high - low)
        start = 0
        while start < len(leads):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 1_000_000, "right")))
            number = (high - low)[start:stop]
            one = np.repeat(leads[start:stop], number)
            two = others[np.arange(len(one)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low[start:stop], number)]
            both = total[one] + total[two]
            least = threshold / (1 + threshold) * both - 1e-6
            near = (group[one] != group[two]) & (np.minimum(rest[one], rest[two]) >= least)
            one, two, most = one[near], two[near], (both - 2 * least)[near]
            near = np.bitwise_count(parity[one] ^ parity[two]).sum(axis=1, dtype=np.int64) <= most
            yield pa.record_batch([rows["id"].take(pa.array(one[near])), rows["id"].take(pa.array(two[near]))], ["id", "other"])
            start = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            rows = pa.concat_batches([rows, batch]) if rows is not None else batch
            if len(rows):
                cell = rows["cell"].to_numpy()
                whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
                yield from pairs(rows.slice(0, whole))
                rows = rows.slice(whole)
        if rows is not None:
            yield from pairs(rows)

    return run


def _crowded_candidates(crowded: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """(id, other, members): all pairs of crowded documents of different groups that may overlap enough.

    Near duplicates share one of their rarest shingles. So what most documents
    have in common, such as the text of a form, brings no pairs together.
    """
    kind = dict(crowded.dtypes)["id"]
    texts = only(docs, crowded).join(broadcast_if_small(crowded), "id")
    common = texts.mapInArrow(_counted(size), "counter int, number long").groupBy("counter").agg(F.sum("number").alias("number")).where("number > 1").toArrow()
    number = np.zeros(COUNTERS, np.int32)
    number[common["counter"].to_numpy()] = common["number"].to_numpy()
    schema = f"id {kind}, group {kind}, total long, parity binary, key long, rest long, lead boolean"
    rows = _dealt(stored(texts.mapInArrow(_rarest(size, threshold, number), schema), "rare_shingles"))
    pairs = rows.repartition("cell").sortWithinPartitions("cell", "side").mapInArrow(_meeting(threshold), f"id {kind}, other {kind}")
    pairs = pairs.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    return stored(pairs.withColumn("members", F.lit(0)), "crowded_candidates")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (id, other) that do overlap enough.

    A document with very many partners is copied once for each PARTNERS of
    them, so that they are compared in different tasks.
    """
    texts = only(texts, pairs.select(F.explode(F.array("id", "other")).alias("id")))
    part = F.floor(F.col("members") / PARTNERS)
    others = pairs.groupBy("other").agg(F.max(part).alias("parts"))
    others = others.join(texts.toDF("other", "other_text"), "other")
    others = others.select("other", "other_text", F.explode(F.sequence(F.lit(0), "parts")).alias("part"))
    pairs = pairs.select("id", "other", F.pmod(F.xxhash64("id"), part + 1).alias("part"))
    both = pairs.join(others, ["other", "part"]).join(texts, "id").select("id", "other", "text", "other_text")
    return both.mapInArrow(_overlaps(size, threshold), pairs.select("id", "other").schema)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id, class_id): one row for each document id, and the least id of its group.

    Groups are the connected components of the pairs whose multisets of
    ``size``-word shingles overlap by ``threshold`` or more. Case, spacing and
    punctuation do not count, and in scripts without spaces each character is a word. Documents with the same multiset are one node,
    so copies are never compared with each other.

    Texts without words (null, empty, punctuation only) are groups of their
    own; a text of fewer than ``size`` words has one shingle, all its words.
    Documents in a bucket with many unlike ones, such as filled-in forms, are
    also compared with all others that share one of their rarest shingles.
    Rows that repeat an id are one document, in the group of any of its texts;
    rows without an id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signed(size), f"id {kind}, total long, whole long, whole2 long, bands array<long>"), "signatures")
    same = stored(signed.groupBy("whole", "whole2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "copies")
    copies = signed.select("id", "whole", "whole2").join(broadcast_if_small(same.where("copies > 1")), ["whole", "whole2"])
    copies = copies.select("id", F.col("first").alias("other")).where("id != other").distinct()
    firsts = signed.join(same.select(F.col("first").alias("id"), "whole", "whole2"), ["id", "whole", "whole2"]).dropDuplicates(["id", "whole", "whole2"])
    firsts = stored(firsts.select("id", "total", "bands"), "distinct_signatures")
    buckets = _buckets(firsts)
    near = _verified(_candidates(firsts, buckets, threshold), docs, size, threshold)
    linked = components(near.toDF("node", "other"))
    crowded = _crowded(firsts, buckets, linked.toDF("id", "group"))
    near = _verified(_crowded_candidates(crowded, docs, size, threshold), docs, size, threshold)
    grouped = components(linked.toDF("node", "other").union(near).union(copies)).toDF("id", "class_id")
    return docs.select("id").distinct().join(grouped, "id", "left").select(F.col("id").alias(id), F.coalesce("class_id", "id").alias("class_id"))
