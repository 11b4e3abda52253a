"""Removal of line runs that repeat across documents.

Extraction joins and wraps lines at will, so a line here also ends where a sentence
does, and before a capitalised word. A passage then has the same lines wherever it stands.

Documents are sequences of line ids. Prefix doubling names the run of 1, 2, 4, ...
lines at every position: a run's name is made from the names of its halves, and
equal names mean equal runs. Two overlapping runs of a power of two name a run of any
length. Positions whose runs share a name form an interval of the suffix array with
that common prefix.

A run is long enough once it has ``min_words`` words. The shortest such run from each
line on, and up to each line, cover every maximal repeated run between them. So it
is enough to group those, keep the first copy and delete the lines of the others.

Equal runs have the same longest line. Only runs whose longest line stands elsewhere
too are named, and only once for all documents with the same text, which spares most
of the text that second step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cyclesight.llm.tables import stored

_MIX = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9, 0xD6E8FEB86659FD93]], np.uint64)
SPACE, CAPITAL, SENTENCE_END = 1, 2, 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """What each character means for the end of a line."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isspace():
            kinds[code] = SPACE
        elif chr(code).isupper():
            kinds[code] = CAPITAL
    kinds[[ord(x) for x in ".!?。！？"]] = SENTENCE_END
    return kinds


def cut_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters and words before each line, and in the whole text; white space ends the line before it."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = _kinds()[codes]
    edges = np.flatnonzero(np.diff(kinds == SPACE, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    breaks = np.searchsorted(np.flatnonzero(codes == 10), starts)
    new = (kinds[starts[1:]] == CAPITAL) | (kinds[ends[:-1] - 1] == SENTENCE_END) | (breaks[1:] > breaks[:-1])
    words = np.concatenate(([0], np.flatnonzero(new) + 1))
    return np.concatenate(([0], starts[words[1:]], [len(codes)])), np.append(words, len(starts))


def _combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """128-bit names, as pairs of numbers, made from the ordered pairs of two lists of names."""
    mixed = first * _MIX[0] + (second ^ (second >> np.uint64(29))) * _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    mixed = mixed * _MIX[0, ::-1] + mixed[:, ::-1] * _MIX[1, ::-1]
    return mixed ^ (mixed >> np.uint64(31))


def _over_runs(values: np.ndarray, combine: Callable, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Combine the lines' values over each run, by doubling the length that a value stands for."""
    level = np.floor(np.log2(length)).astype(np.int64)
    out = np.empty((len(first), *values.shape[1:]), values.dtype)
    for k in range(int(level.max()) + 1):
        at = level == k
        out[at] = combine(values[first[at]], values[first[at] + length[at] - (1 << k)])
        if len(values) > 1 << k:
            values = combine(values[: -(1 << k)], values[1 << k :])
    return out


def line_ids(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit id for each line of a text, made from its words, and the words before each line and in all."""
    _, total = cut_lines(text)
    words = text.split()
    spaced = " ".join(words)
    at = np.cumsum(np.fromiter(chain((0,), map(len, words)), np.int64, len(words) + 1) + 1)[total] - 1
    lines = map(spaced.__getitem__, map(slice, at[:-1].tolist(), (at[1:] - 1).tolist()))
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.uint64).reshape(-1, 2), total


class LongRuns:
    """The shortest runs of at least ``min_words`` words that start or end at each line of a text."""

    def __init__(self, ids: np.ndarray, total: np.ndarray, min_words: int):
        self.ids = ids
        starts = np.flatnonzero(total[:-1] + min_words <= total[-1])
        ends = np.flatnonzero(total >= min_words)
        forward = np.searchsorted(total, total[starts] + min_words)
        backward = np.searchsorted(total, total[ends] - min_words, "right") - 1
        runs = np.unique(np.concatenate((starts << 32 | forward, backward << 32 | ends)))
        self.first = runs >> 32
        self.length = (runs & 0xFFFFFFFF) - self.first
        # The smallest key is that of the longest line.
        shortness = (255 - np.minimum(np.diff(total), 255)).astype(np.uint64)
        self.keys = shortness << np.uint64(56) | self.ids[:, 0] >> np.uint64(8)
        self.longest = _over_runs(self.keys, np.minimum, self.first, self.length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the runs' longest lines, and how many lines of the text have each."""
        keys, counts = np.unique(self.keys, return_counts=True)
        chosen = np.unique(self.longest)
        return chosen, counts[np.searchsorted(keys, chosen)]

    def named(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First line, number of lines and name of the runs whose longest line is among ``anchors``."""
        kept = np.isin(self.longest, anchors)
        first, length = self.first[kept], self.length[kept]
        if not len(first):
            return first, length, np.empty((0, 2), np.uint64)
        names = _over_runs(self.ids, _combined, first, length)
        return first, length, _combined(names, np.stack([length, length], 1).astype(np.uint64))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(x.view(np.int64) for x in parts)])


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines whose numbers are listed."""
    out = []
    for text, lines in zip(texts, gone, strict=True):
        text, lines = text.as_py(), lines.as_py()
        if lines:
            cuts = cut_lines(text)[0].tolist()
            dropped = set(lines)
            left = "".join(text[cuts[i] : cuts[i + 1]] for i in range(len(cuts) - 1) if i not in dropped)
            text = left.rstrip() if len(cuts) - 2 in dropped else left
        out.append(text)
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete the later copies of line runs that documents share.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. Lines are equal
            if their words are; the white space between them doesn't count.
        min_words: words that a run needs to count as repeated.

    Returns:
        One row per input row: ``doc_id``, ``text`` without the deleted lines,
        and ``n_deleted``, their number. The first copy, by doc_id and then by
        line, stays. Of overlapping copies in one document, what comes first
        stays. A document whose lines all go has an empty text; a null text
        stays null. Texts without a repeated run stay as they are. Rows that
        agree in doc_id and text count as one document and are treated alike.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Shorter texts can't hold a run.
            read = ((i, *line_ids(x.as_py())) for i, x in enumerate(batch.column(2)) if len(x.as_py() or "") >= 2 * min_words - 1)
            found = [(i, ids, np.diff(total).astype(np.int32), *LongRuns(ids, total, min_words).anchors()) for i, ids, total in read if total[-1] >= min_words]
            kept, ids, words, anchors, counts = zip(*found) if found else ([], [], [], [], [])
            columns = [batch.column(c).take(pa.array(kept, pa.int64())) for c in (0, 1)]
            columns += [pa.array([x.tobytes() for x in part], pa.binary()) for part in (ids, words)]
            columns += [pa.array([x.view(np.int64) for x in part], pa.list_(pa.int64())) for part in (anchors, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same", "ids", "words", "anchor", "n"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, words, anchors in zip(*(batch.column(c) for c in (2, 3, 4)), strict=True):
                ids = np.frombuffer(ids.as_py(), np.uint64).reshape(-1, 2)
                total = np.append(0, np.cumsum(np.frombuffer(words.as_py(), np.int32), dtype=np.int64))
                own = LongRuns(ids, total, min_words)
                found.append(own.named(np.array(anchors.as_py(), np.int64).view(np.uint64)))
            doc = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            columns = [batch.column(0).take(doc), batch.column(1).take(doc)]
            columns += [pa.array(_joined([x[k] for x in found]), pa.int32()) for k in (0, 1)]
            columns += [pa.array(_joined([x[2][:, k].copy() for x in found])) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same", "first", "n", "name", "name2"])

    text_key = F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    key_type = "same struct<a: bigint, b: int>"
    keyed = docs.select(F.col("doc_id").cast("long"), text_key.alias("same"), F.col("text").cast("string").alias("text"))
    schema = f"doc_id long, {key_type}, ids binary, words binary, anchor array<long>, n array<long>"
    found = stored(keyed.mapInArrow(lines, schema), "lines")

    # One row for each text and anchor, with the first and last document that have the text.
    owner = F.struct("doc_id")
    anchors = found.select("doc_id", "same", F.inline(F.arrays_zip("anchor", "n")), (F.octet_length("words") / 4).cast("int").alias("n_lines"))
    texts = anchors.groupBy("same", "anchor").agg(
        F.min(owner).alias("owner"), F.max(owner).alias("last"), F.max("n").alias("n"), F.max("n_lines").alias("n_lines")
    )
    texts = stored(texts, "line-texts")
    elsewhere = texts.groupBy("anchor").agg(F.sum("n").alias("places")).where("places > 1")
    suspects = (
        texts.join(elsewhere, "anchor", "left")
        .where("places > 1 or owner != last")
        .groupBy("same")
        .agg(F.min("owner").alias("owner"), F.max("n_lines").alias("n_lines"), F.collect_set(F.when(F.col("places") > 1, F.col("anchor"))).alias("anchors"))
    )
    suspects = stored(suspects, "line-suspects")

    # What is joined to the documents grows with them, so it is never broadcast.
    searched = found.drop("anchor", "n").join(suspects.where(F.size("anchors") > 0).hint("merge"), "same")
    searched = searched.where(F.col("doc_id").eqNullSafe(F.col("owner.doc_id"))).select("doc_id", "same", "ids", "words", "anchors")
    named = stored(searched.mapInArrow(runs, f"doc_id long, {key_type}, first int, n int, name long, name2 long"), "line-runs")
    place = F.struct("doc_id", "same", "first")
    repeated = named.groupBy("name", "name2").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept != other")
    copies = named.join(repeated.select("name", "name2", "kept"), ["name", "name2"]).where(place != F.col("kept"))
    # Runs overlap, so they are listed line by line only once they stand together.
    runs_of = copies.groupBy("same").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    lines_of = F.transform("runs", lambda run: F.sequence(run["first"], run["first"] + run["n"] - 1))
    deleted = runs_of.select("same", F.array_distinct(F.flatten(lines_of)).alias("gone"))

    decided = suspects.drop("anchors").join(deleted, "same", "left")
    copy = F.col("owner").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("owner.doc_id"))
    cut = F.col("gone").isNotNull() & ~copy
    # Texts that stay as they are don't pass through Python.
    shortened = _without_lines(F.when(cut, F.col("text")), F.when(cut, F.col("gone")))
    return keyed.join(decided.hint("merge"), "same", "left").select(
        "doc_id",
        F.when(copy, "").when(cut, shortened).otherwise(F.col("text")).alias("text"),
        F.when(copy, F.col("n_lines")).when(cut, F.size("gone")).otherwise(0).alias("n_deleted"),
    )
