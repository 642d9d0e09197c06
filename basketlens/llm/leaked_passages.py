"""Benchmark passages inside documents, also when slightly edited.

Training on benchmark items spoils the benchmark.  An item counts as leaked when some
stretch of a document lies within an edit distance of a fifth of the item's length.
Case of ASCII letters, values of digits and kinds of white space are ignored.  Steps, all per batch of whole texts:

1. Every 6-byte gram that a text shares with an item, wherever it starts, votes for the
   place where the item would begin.
2. Votes are counted per item over places that a fifth of edits can shift apart.  Places
   with about as many votes as the most edited passages keep go on.
3. The exact edit distance between item and surrounding text decides.

Items of a few words are searched for as they are, without edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import ragged, slices, text_bytes
from .language import folded_bytes

#: Edits allowed per character of the item.
MAX_EDITS = 0.2
#: Shorter items are found only without edits, as whole words.
MIN_CHARS = 32
#: Bytes of items searched for in one pass; more items take several passes.
BLOCK_BYTES = 1 << 20
GRAM = 6
#: Votes that a place needs: a share of the item's bytes, less a constant, and one at least.
VOTE_SHARE, VOTES_LESS = 0.2, 6
#: Bytes of text whose votes are counted at once, besides the overlap with the next ones.
SEGMENT = 1 << 17
GRAM_BITS, VOTE_BITS = 22, 20
ODD = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id:long,start:int,length:int,edits:int>>"
TEXT_SLICE = 1 << 20


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes without case of ASCII letters, value of digits and kind of white space."""
    table = folded_bytes()
    table[[9, 10, 11, 12, 13]] = ord(" ")
    return table[data]


def gram_cells(data: np.ndarray) -> np.ndarray:
    """Table cell of the gram that starts at each byte."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64)
    padded = np.concatenate([data, np.zeros(8 - GRAM, np.uint8)])
    words = np.ndarray((len(data) - GRAM + 1,), "<u8", padded, 0, (1,)) << np.uint64(64 - 8 * GRAM)
    return (words * ODD >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


class Item:
    """One benchmark item, ready for the distance computation."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.data = item_id, folded(np.frombuffer(text.encode(), np.uint8))
        self.text = self.data.tobytes().decode()
        self.size = len(self.text)
        self.limit = int(MAX_EDITS * self.size)
        self.room = max(1, int(MAX_EDITS * len(self.data)))  # bytes that the edits may shift the text by
        self.rows: dict[str, int] = {}
        for i, char in enumerate(self.text):
            self.rows[char] = self.rows.get(char, 0) | 1 << i

    def closest(self, text: str) -> tuple[int, int]:
        """Fewest edits between the item and any stretch of ``text``, and where that stretch ends.

        Bit-parallel dynamic programming: one integer holds a column of the table.
        """
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, edits, best = full, 0, self.size, (self.size, 0)
        for at, char in enumerate(text, 1):
            equal = self.rows.get(char, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
            if right_up & last:
                edits += 1
            elif right_down & last:
                edits -= 1
                if edits < best[0]:
                    best = (edits, at)
            right_up, right_down = right_up << 1 & full, right_down << 1 & full
            up, down = right_down | (full & ~(equal | down | right_up)), right_up & (equal | down)
        return best


class PassageIndex:
    """The grams of benchmark items, with the items and offsets they occur at."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [Item(i, text) for i, text in items]
        self.short = [k for k, item in enumerate(self.items) if item.size < MIN_CHARS]
        size = np.array([len(item.data) for item in self.items], np.int64)
        self.room = np.array([item.room for item in self.items], np.int64)
        self.votes = np.maximum(1, VOTE_SHARE * size - VOTES_LESS)
        self.longest = int(size.max())
        self.overlap = 2 * self.longest
        places = (SEGMENT + self.overlap + self.longest) // self.room + 2
        self.base = np.cumsum(places) - places
        cells, owner, offset = [], [], []
        for k, item in enumerate(self.items):
            if item.size >= MIN_CHARS:
                own = gram_cells(item.data)
                at = np.arange(len(own))
                # A gram that an item repeats within its room votes once there.
                once = np.unique(own * (len(own) + 1) + at // item.room, return_index=True)[1]
                cells.append(own[once]), offset.append(at[once]), owner.append(np.full(len(once), k))
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        order = np.argsort(join(cells), kind="stable")
        self.owner, self.offset = join(owner)[order], join(offset)[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(join(cells), minlength=1 << GRAM_BITS))])

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, lowest byte position where the item would start); it may start up to twice its room later.

        ``data`` holds many folded texts one after the other, ``offsets`` their bounds.
        """
        found: set[tuple[int, int, int]] = set()
        for begin in range(0, len(data) if len(self.owner) else 0, SEGMENT):
            cells = gram_cells(data[begin : begin + SEGMENT + self.overlap])
            known = self.first[cells + 1] - self.first[cells]
            gram = ragged(self.first[cells], known)
            at, item = np.repeat(np.arange(len(cells)), known), self.owner[gram]
            place = (at - self.offset[gram] + self.longest) // self.room[item]
            slot = (self.base[item] + place) & ((1 << VOTE_BITS) - 1)
            votes = np.bincount(slot, minlength=1 << VOTE_BITS)
            enough = np.flatnonzero((votes + np.roll(votes, -1))[slot] >= self.votes[item])
            text = np.searchsorted(offsets, begin + at[enough], "right") - 1
            start = begin + place[enough] * self.room[item[enough]] - self.longest
            found.update(zip(text.tolist(), item[enough].tolist(), start.tolist()))
        return found

    def whole(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, byte position) of the first exact occurrence of each short item in each text."""
        flat = data.tobytes() if self.short else b""
        for k in self.short:
            wanted = self.items[k].data.tobytes()
            at = flat.find(wanted)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                begin, end, until = int(offsets[text]), int(offsets[text + 1]), at + len(wanted)
                inside = (at > begin and _one_word(flat[at - 1 : at + 1])) or (until < end and _one_word(flat[until - 1 : until + 1]))
                if until <= end and not inside:
                    yield text, k, at
                    at = end - 1
                at = flat.find(wanted, at + 1)

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Per text, the closest stretch for each item that it leaks."""
        stretches: list[tuple[int, int, int, int]] = []
        for text, k, start in sorted(self.candidates(data, offsets)):
            item = self.items[k]
            first = max(int(offsets[text]), start - item.room)
            end = min(int(offsets[text + 1]), start + len(item.data) + 3 * item.room + 1)
            if stretches and stretches[-1][:2] == (text, k) and first <= stretches[-1][3]:
                stretches[-1] = (*stretches[-1][:3], end)  # overlapping stretches are searched once
            else:
                stretches.append((text, k, first, end))
        best: dict[tuple[int, int], tuple[int, int, int]] = {(text, k): (0, at, self.items[k].size) for text, k, at in self.whole(data, offsets)}
        for text, k, first, end in stretches:
            item, key = self.items[k], (text, k)
            if key in best and best[key][0] == 0:
                continue
            edits, until = item.closest(data[first:end].tobytes().decode("utf-8", "ignore"))
            if edits <= item.limit and edits:  # a wider look finds the closest stretch in full
                first = max(int(offsets[text]), first - len(item.data))
                while first > offsets[text] and data[first] & 0xC0 == 0x80:  # not inside a character
                    first -= 1
                edits, until = item.closest(data[first : min(end + len(item.data), offsets[text + 1])].tobytes().decode("utf-8", "ignore"))
            if edits <= item.limit and (key not in best or edits < best[key][0]):
                best[key] = (edits, first, until)
        out: list[list[dict]] = [[] for _ in offsets[1:]]
        for (text, k), (edits, first, until) in sorted(best.items()):
            before = int(np.count_nonzero(data[offsets[text] : first] & 0xC0 != 0x80))
            start = max(0, before + until - self.items[k].size)
            out[text].append({"item_id": self.items[k].item_id, "start": start, "length": before + until - start, "edits": edits})
        return out


def _one_word(pair: bytes) -> bool:
    """Whether two neighbouring bytes belong to one word; scripts without spaces have no such bounds."""
    return pair.isalnum()


def leaked_items(text: Column | str, index: PassageIndex) -> Column:
    """Items that a text leaks, with the closest stretch in code points; none for null texts.

    ``start`` is where the item would begin if it ended where the stretch ends.
    """

    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("edits", pa.int32())])
        for texts in batches:
            rows: list[list[dict]] = []
            for part in slices(texts, TEXT_SLICE):
                flat, offsets = text_bytes(part)
                rows += index.leaks(folded(flat), offsets)
            yield pa.array(rows, pa.list_(kind))

    return F.arrow_udf(leaks, LEAKS)(text)


def item_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over all items that are not blank, of bounded size each."""
    items = benchmark.where(F.col("text").rlike(r"\S")).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks if total else 0):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        if own:
            yield PassageIndex(sorted((tuple(r) for r in own), key=repr))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``start``, ``length``, ``edits``.

    Null and blank items are not searched for; items shorter than ``MIN_CHARS`` are found without edits.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, length int, edits int")
    for index in item_blocks(benchmark):
        leaks = docs.select("doc_id", F.explode(leaked_items("text", index)).alias("leak"))
        found = found.union(leaks.select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item; all columns stay."""
    for index in item_blocks(benchmark):
        docs = docs.where(F.size(leaked_items("text", index)) == 0)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
