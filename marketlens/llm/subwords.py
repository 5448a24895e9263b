"""Encoding text with a trained SentencePiece BPE model, and decoding it.

BPE starts from single characters and joins the neighbours whose union is the
best-ranked piece of the vocabulary, again and again, until no neighbours are
a piece. Here the distinct words of many texts lie in flat arrays and advance
together: each round finds the best rank of every word, joins its pairs of
that rank from the left, and closes the gaps.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import content, pieces

SPACE = "▁"
#: The rank of neighbours that are no piece together.
APART = np.iinfo(np.int32).max
CODE_POINTS = 1 << 21


class Vocabulary(NamedTuple):
    """A BPE model as sorted arrays; ids from ``size`` on are characters without a piece of their own."""

    size: int
    end: int
    byte_ids: np.ndarray
    #: The id of each code point; the last one stands for all that follow.
    characters: np.ndarray
    #: Neighbouring characters inside any piece, as first * CODE_POINTS + second.
    neighbours: np.ndarray
    #: left id * 2 ** 32 + right id of all pairs that are a piece, with its rank and id.
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    #: Whether a piece can make one of its own rank or a better one with a neighbour.
    restless: np.ndarray
    #: The piece that long runs of spaces fall into, as a number of spaces; 0 if they don't.
    blanks: int
    #: What each id stands for: its bytes one after another, and where each id's begin.
    surfaces: np.ndarray
    surface_bounds: np.ndarray
    #: Ids that begin with the space which encoding puts before a text.
    begins_with_space: np.ndarray

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and id of the piece that each left and right id make together."""
        key = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], APART), self.joined[at]


def vocabulary(model_file: str) -> Vocabulary:
    """Reads a model; it must be a BPE model with byte fallback that takes text as it is."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    ids = range(size)
    if model.normalize(" ﬁ  a ") != f"{SPACE * 2}ﬁ{SPACE * 2}a{SPACE}" or not any(map(model.is_byte, ids)):
        raise ValueError(f"{model_file} changes its text or has no byte fallback")
    names = model.id_to_piece(list(ids))
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    known = {names[i]: i for i in ids if i not in special}
    characters = sorted({c for piece in known for c in piece})
    symbols = known | {c: size + i for i, c in enumerate(c for c in characters if c not in known)}
    rank = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1]
    pairs = sorted(
        ((symbols[piece[:k]] << 32) + symbols[piece[k:]], rank[i], i)
        for piece, i in known.items()
        for k in range(1, len(piece))
        if piece[:k] in symbols and piece[k:] in symbols
    )
    neighbours = {ord(a) * CODE_POINTS + ord(b) for piece in known for a, b in zip(piece, piece[1:])}
    byte_ids = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
    surfaces = [b"" if model.is_control(i) else b" \xe2\x81\x87 " if model.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in ids]
    for byte, i in byte_ids.items():
        surfaces[i] = bytes([byte])
    keys, ranks, joined = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
    restless = np.zeros(len(symbols) + size, bool)
    for part in (keys >> 32, keys & 0xFFFFFFFF):
        restless[part[ranks <= np.r_[rank, np.full(len(symbols), -1)][part]]] = True
    table = np.full(max(map(ord, characters)) + 2, -1, np.int32)
    table[[ord(c) for c in characters]] = [symbols[c] for c in characters]
    found = Vocabulary(
        size=size,
        end=model.eos_id(),
        byte_ids=np.array([byte_ids[b] for b in range(256)], np.int32),
        characters=table,
        neighbours=np.array(sorted(neighbours), np.int64),
        pairs=keys,
        ranks=ranks.astype(np.int32),
        joined=joined.astype(np.int32),
        restless=restless,
        blanks=0,
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_bounds=np.cumsum([0, *map(len, surfaces)]),
        begins_with_space=np.array([i not in special and names[i].startswith(SPACE) for i in ids]),
    )
    runs = {len(piece): i for piece, i in known.items() if set(piece) == {SPACE}}
    if len({rank[i] for i in runs.values()}) == 1:  # then spaces join strictly from the left
        longest = max(runs)
        spaces = merge(np.full(2 * longest, runs[1], np.int32), np.arange(2 * longest) == 0, found)
        if spaces[spaces >= 0].tolist() == [runs[longest]] * 2:
            found = found._replace(blanks=longest)
    return found


def _first_in_run(hits: np.ndarray) -> np.ndarray:
    """Of positions that follow each other directly, the first, the third, and so on."""
    number = np.arange(len(hits))
    begins = np.r_[True, np.diff(hits) > 1]
    return hits[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


def merge(symbols: np.ndarray, cuts: np.ndarray, v: Vocabulary) -> np.ndarray:
    """The pieces of flat ``symbols``, each at the place where it begins; -1 elsewhere.

    ``cuts`` is true where a word begins. One by one, a word would join its
    best pair, the leftmost of equals. All pairs of the best rank join at once,
    up to one that makes a pair which is at least as good: that one is next.
    """
    found = np.full(len(symbols), -1, np.int32)
    at, word = np.arange(len(symbols)), np.cumsum(cuts)
    rank, joined = v.pair(symbols[:-1], symbols[1:])
    rank, joined = np.r_[np.where(cuts[1:], APART, rank), APART], np.r_[joined, 0]
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        going = best < APART
        if not going.all():
            found[at[~going]] = symbols[~going]
            symbols, at, word, rank, joined, best = (x[going] for x in (symbols, at, word, rank, joined, best))
            if not len(symbols):
                break
        hits = _first_in_run(np.flatnonzero(rank == best))
        new = joined[hits]
        restless = np.flatnonzero(v.restless[new])
        if len(restless):
            at_hit, piece = hits[restless], new[restless]
            follows = np.r_[False, np.diff(hits) == 2][restless]  # the pair before this one is joined by then
            before = np.where(follows, new[restless - 1], symbols[at_hit - 1])
            with_before = np.where((at_hit > 0) & (word[at_hit - 1] == word[at_hit]), v.pair(before, piece)[0], APART)
            after = np.minimum(at_hit + 2, len(symbols) - 1)
            with_after = np.where((after == at_hit + 2) & (word[after] == word[at_hit]), v.pair(piece, symbols[after])[0], APART)
            better = np.zeros(len(hits), np.int64)
            better[restless] = np.minimum(with_before, with_after) <= best[at_hit]
            earlier = np.cumsum(better) - better
            first = np.flatnonzero(np.r_[True, np.diff(word[hits]) > 0])
            hits = hits[earlier == np.repeat(earlier[first], np.diff(np.r_[first, len(hits)]))]
        symbols[hits] = joined[hits]
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        hits = hits - np.arange(len(hits))  # one symbol fewer for each join before
        symbols, at, word, rank, joined = (x[kept] for x in (symbols, at, word, rank, joined))
        changed = np.concatenate([hits, hits[hits > 0] - 1])
        right = np.minimum(changed + 1, len(symbols) - 1)
        ranks, ids = v.pair(symbols[changed], symbols[right])
        rank[changed] = np.where((word[changed] == word[right]) & (changed < right), ranks, APART)
        joined[changed] = ids
    return found


def _words_encoded(words: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and where each word's begin (and the end)."""
    data, bounds = content(words)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = np.where(codes == 32, np.uint32(ord(SPACE)), codes)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    symbols = v.characters[np.minimum(codes, len(v.characters) - 1)]

    # No piece crosses a place whose two characters are neighbours in no piece.
    both = codes[:-1].astype(np.int64) * CODE_POINTS + codes[1:]
    near = np.minimum(np.searchsorted(v.neighbours, both), len(v.neighbours) - 1)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    cuts = first[starts] | np.r_[True, v.neighbours[near] != both]
    if v.blanks:  # the leftmost spaces join first, so a long run falls into pieces of the longest kind
        number = np.arange(len(codes))
        blank = codes == ord(SPACE)
        since = number - np.maximum.accumulate(np.where(blank & ~np.r_[False, blank[:-1]] | first[starts], number, 0))
        cuts |= blank & (since > 0) & (since % v.blanks == 0)
    found = merge(symbols, cuts, v)

    ids = np.full(len(data), -1, np.int32)
    ids[starts] = np.where(found < v.size, found, -1)
    alone = np.flatnonzero((symbols < 0) | (found >= v.size))
    lengths = np.diff(np.r_[starts, len(data)])[alone]
    spelt = np.repeat(starts[alone] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    ids[spelt] = v.byte_ids[data[spelt]]
    some = ids >= 0
    return ids[some], np.r_[0, np.cumsum(some)][bounds]


def _gathered(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each group in ``which``, one after another, and how many each has."""
    sizes = np.diff(bounds)[which]
    return values[np.repeat(bounds[which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def encoded(texts: pa.Array, v: Vocabulary) -> pa.Array:
    """The ids of each text with the end id; null counts as empty."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, bounds = content(texts)
    blank = np.r_[data == 32, False]
    begins = blank & ~np.r_[False, blank[:-1]]
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    ends = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
    words = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
    ids, places = _words_encoded(words.dictionary, v)
    stop = len(places) - 1  # the end id is one more word
    in_text = np.searchsorted(starts, bounds[1:])
    order = np.insert(words.indices.to_numpy(), in_text, stop)
    flat, sizes = _gathered(np.r_[ids, np.int32(v.end)], np.r_[places, places[-1] + 1], order)
    total = np.r_[0, np.cumsum(sizes)][np.r_[0, in_text + np.arange(1, len(in_text) + 1)]]
    return pa.ListArray.from_arrays(pa.array(total.astype(np.int32)), pa.array(flat))


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


def decoded(ids: pa.Array, v: Vocabulary) -> pa.Array:
    """The text of each list of ids; null for null.

    Control ids stand for nothing, and bytes that are no UTF-8 for one
    replacement character each.
    """
    codes, bounds = pc.list_flatten(ids).to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
    data, sizes = _gathered(v.surfaces, v.surface_bounds, codes)
    at = np.r_[0, np.cumsum(sizes)]
    says = np.flatnonzero(sizes)
    first = says[np.minimum(np.searchsorted(says, bounds[:-1]), len(says) - 1)] if len(says) else np.zeros(len(ids), np.int64)
    starts, ends = at[bounds[:-1]], at[bounds[1:]]
    if len(says):
        starts = starts + ((first < bounds[1:]) & v.begins_with_space[codes[first]])
    whole = data.tobytes()
    texts = [whole[a:b].decode(errors="each_byte") for a, b in zip(starts.tolist(), ends.tolist())]
    return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


def encode(docs: DataFrame, v: Vocabulary, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, decoded): the ids of each whole text, and the text that they decode to.

    The end id comes last; null and empty texts have that one alone. Repeated
    rows and rows without an id are rows like others. Other columns are
    ignored. Texts go through in small pieces, so that a task needs the same
    memory for any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                ids = encoded(texts, v)
                yield pa.record_batch([part["id"], ids, decoded(ids, v)], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return found.withColumnRenamed("id", id)


def decode(ids: Column, v: Vocabulary) -> Column:
    """The text that a list of ids stands for; null for null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decoded(batch, v)

    return texts(ids)
