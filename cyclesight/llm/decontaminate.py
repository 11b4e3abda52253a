"""Benchmark passages in training documents, edited copies included.

Smith-Waterman alignment compares a test item with the text around a likely copy.
Substituted, added and lost words only lower the score. A copy that scores enough
has few of them, so a known number of the item's word pairs stay whole, close
together. Texts are searched for such pairs first; no copy is lost by that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items are held in memory in blocks of about this many bytes of text.
BLOCK_BYTES = 32_000_000
#: Of items with fewer words only exact copies count: some of their words stand in many texts by chance.
SHORTEST_EDITED = 8
#: Items with fewer words remove no document: common phrases would take clean ones along.
SHORTEST_REMOVING = 5
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5

_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
FOUND = "array<struct<item_id: bigint, score: double, first_word: int, last_word: int>>"


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; in scripts without spaces each letter is a word."""
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.lower().encode().translate(_SPACED).split()


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word-id sequences: its score and the text position where it ends."""
    steps = np.arange(len(text) + 1) * GAP
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, -MISMATCH)
        row = np.maximum(row - GAP, 0)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top - 1
    return best, end


def copy_bounds(size: int, least: float) -> tuple[int, int]:
    """Fewest word pairs of an item that a copy keeps, and most words that it spans.

    A copy with m of n words and e edits scores m - e/2, at least ``least`` * n.
    So e is at most 2 (m - least * n), and m - 1 - e pairs stay whole.
    """
    return max(1, ceil((2 * least - 1) * size - 1 - 1e-9)), int((3 - 2 * least) * size + 1e-9)


@dataclass
class ItemBlock:
    """Some test items as word ids, with an index of their word pairs."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]
    #: Codes of all pairs; the items that hold pair k are holders[starts[k] : starts[k + 1]].
    pairs: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    #: Items of a single word, by word id.
    single: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> ItemBlock:
        vocabulary: dict[bytes, int] = {}
        kept = [(i, w) for i, text in rows if (w := normal_words(text))]
        words = [np.array([vocabulary.setdefault(x, len(vocabulary)) for x in w]) for _, w in kept]
        none = np.empty(0, np.int64)
        block = cls([i for i, _ in kept], words, vocabulary, none, none, none)
        codes = np.concatenate([none, *(block.codes(w)[0] for w in words)])
        order = np.argsort(codes, kind="stable")
        block.pairs, starts = np.unique(codes[order], return_index=True)
        block.starts = np.append(starts, len(codes))
        block.holders = np.repeat(np.arange(len(words)), [len(w) - 1 for w in words])[order]
        for item, w in zip(block.ids, words, strict=True):
            if len(w) == 1:
                block.single.setdefault(int(w[0]), []).append(item)
        return block

    def word_ids(self, text: str | None) -> np.ndarray:
        """Word ids of a text; words that no item has are -1."""
        words = normal_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    def codes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the word pairs whose words both occur in items, and where they start."""
        known = ids >= 0
        at = np.flatnonzero(known[:-1] & known[1:])
        return ids[at] * len(self.vocabulary) + ids[at + 1], at

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the items' word pairs in a text, and where they start."""
        codes, at = self.codes(ids)
        if not len(codes) or not len(self.pairs):
            return np.empty(0, np.int64), at[:0]
        number = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        found = self.pairs[number] == codes
        return number[found], at[found]

    def pairs_kept(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that hold some of the given distinct pairs, and how many of their pairs these are."""
        first, count = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.unique(self.holders[at], return_counts=True)

    def find(self, text: str | None, least: float, shortest_edited: int = SHORTEST_EDITED) -> list[dict]:
        """Items that a text holds with at least the share ``least`` of their full score; short ones in full."""
        ids = self.word_ids(text)
        numbers, at = self.hits(ids)
        found = []
        if self.single:
            for word, first in zip(*(x.tolist() for x in np.unique(ids, return_index=True)), strict=True):
                found += [dict(item_id=item, score=1.0, first_word=first, last_word=first) for item in self.single.get(word, ())]
        for item, kept in zip(*(x.tolist() for x in self.pairs_kept(np.unique(numbers))), strict=True):
            words, best = self.words[item], (0.0, 0, 0)
            share = least if len(words) >= shortest_edited else 1.0
            fewest, longest = copy_bounds(len(words), share)
            if kept < fewest:
                continue
            places = at[np.isin(self.pairs[numbers], self.codes(words)[0])]
            for first, last in _regions(places, fewest, longest, len(ids)):
                region = ids[first:last]
                if np.isin(words, region).mean() < share:
                    continue
                score, end = align(words, region)
                if score > best[0]:
                    _, back = align(words[::-1], region[end::-1])
                    best = (score, first + end - back, first + end)
            if best[0] >= share * len(words) * MATCH:
                found.append(dict(item_id=self.ids[item], score=best[0] / len(words) / MATCH, first_word=best[1], last_word=best[2]))
        return found


def _regions(places: np.ndarray, fewest: int, longest: int, size: int) -> list[tuple[int, int]]:
    """Parts of a text that hold every passage of up to ``longest`` words with ``fewest`` of the word pairs at ``places``."""
    low, high = places[: len(places) - fewest + 1], places[fewest - 1 :]
    near = high - low + 2 <= longest
    first, last = np.maximum(high[near] + 2 - longest, 0), np.minimum(low[near] + longest, size)
    if not len(first):
        return []
    apart = first[1:] > last[:-1]
    return list(zip(first[np.append(True, apart)].tolist(), last[np.append(apart, True)].tolist(), strict=True))


def item_blocks(items: DataFrame, shortest: int = 1) -> Iterator[ItemBlock]:
    """The test items of at least ``shortest`` words, in blocks of bounded size."""
    items = items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        block = ItemBlock.of([(r["item_id"], r["text"]) for r in rows if len(normal_words(r["text"])) >= shortest])
        if block.ids:
            yield block


def passages(block: ItemBlock, text: Column, least: float, shortest_edited: int) -> Column:
    """Items of the block found in a text, each with its score and the words it spans."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        return pa.array([block.find(x.as_py(), least, shortest_edited) for x in texts], kind)

    return search(text.cast("string"))


def benchmark_passages(docs: DataFrame, items: DataFrame, least: float = 0.6, shortest_edited: int = SHORTEST_EDITED) -> DataFrame:
    """Test items found in documents.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        items: ``item_id`` and ``text`` of the test items. Null texts and texts without
            words take no part.
        least: smallest score, as a share of the item's score against itself.
        shortest_edited: items with fewer words count only where all their words stand in a row.

    Returns:
        A row per document and item: ``doc_id``, ``item_id``, ``score`` (0 to 1),
        ``first_word`` and ``last_word`` of the best passage. Items with equal
        texts are all listed; repeated documents are listed each time.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word int, last_word int")
    for block in item_blocks(items):
        found = docs.select(F.col("doc_id").cast("long"), F.explode(passages(block, F.col("text"), least, shortest_edited)).alias("p"))
        out = out.unionByName(found.select("doc_id", "p.*"))
    return out


def without_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    least: float = 0.6,
    shortest_edited: int = SHORTEST_EDITED,
    shortest_removing: int = SHORTEST_REMOVING,
) -> DataFrame:
    """The documents that hold no test item of ``shortest_removing`` words or more; all their columns stay."""
    clean = docs
    for block in item_blocks(items, shortest_removing):
        clean = clean.where(F.size(passages(block, F.col("text"), least, shortest_edited)) == 0)
    return clean
