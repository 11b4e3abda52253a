"""Token ids of documents, packed into rows of fixed length for training.

Each task packs the documents it holds by best-fit decreasing: segments, longest
first, go to the open row with the smallest room that still takes them. A
segment tree over room sizes finds that row. Documents longer than a row are cut
into full rows and a rest, and nothing is dropped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Word chunks whose ids a task remembers at a time.
REMEMBERED = 500_000
#: Tokens that a task gathers before it packs them, which bounds its memory.
GATHERED_TOKENS = 16_000_000

PACKED = (
    "input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


class Tokenizer:
    """Byte-level BPE over a rank file, with the ids of frequent chunks remembered.

    The split pattern always starts a new piece at a space that follows a
    non-space and precedes one. So texts with single spaces are encoded chunk
    by chunk, with the same ids as in one go.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_of_text = len(ranks)
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._decode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).decode
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, followed by the end-of-text id."""
        chunks = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        if "  " in text or any(x[-1:].isspace() for x in chunks) or any(x[1:2].isspace() for x in chunks):
            chunks = [text]
        known = self._known
        ids = []
        for chunk in chunks:
            found = known.get(chunk)
            if found is None:
                found = self._encode(chunk)
                if len(chunk) < 40:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[chunk] = found
            ids.append(found)
        return np.fromiter(chain(chain.from_iterable(ids), (self.end_of_text,)), np.uint16 if self.end_of_text < 65536 else np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self._decode([x for x in ids.tolist() if x != self.end_of_text])


class RoomTree:
    """Segment tree over room sizes 0 to ``length``: which sizes have an open row."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, room: int, row: int) -> None:
        if not self.rows[room]:
            self._add(room, 1)
        self.rows[room].append(row)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the open row (its room, its number) with the smallest room of at least ``size``."""
        at = size + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._add(room, -1)
        return room, row


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of segment numbers such that no row's sizes add up to more than ``length``."""
    tree, rows = RoomTree(length), []
    for segment in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[segment])
        found = tree.take(size)
        if found is None:
            rows.append([segment])
            room, row = length, len(rows) - 1
        else:
            room, row = found
            rows[row].append(segment)
        if room > size:
            tree.put(room - size, row)
    return rows


def _packed_batch(ids: list[np.ndarray], docs: list[int | None], length: int) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents; a document longer than a row is cut every ``length`` tokens."""
    segments = [(k, at) for k, x in enumerate(ids) for at in range(0, len(x), length)]
    sizes = np.array([min(length, len(ids[k]) - at) for k, at in segments], np.int64)
    rows = best_fit_decreasing(sizes, length)
    for first in range(0, len(rows), 2000):
        part = rows[first : first + 2000]
        ends = [np.cumsum(sizes[row]).tolist() for row in part]
        tokens = [np.concatenate([ids[k][at : at + length] for k, at in map(segments.__getitem__, row)]) for row in part]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([x.tobytes() for x in tokens], pa.binary()),
                pa.array([len(x) for x in tokens], pa.int32()),
                pa.array([[0, *x] for x in ends], pa.list_(pa.int32())),
                pa.array([[0, *x[:-1]] for x in ends], pa.list_(pa.int32())),
                pa.array([[docs[segments[s][0]] for s in row] for row in part], pa.list_(pa.int64())),
                pa.array([[segments[s][1] for s in row] for row in part], pa.list_(pa.int64())),
            ],
            names=["input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"],
        )


def pack_documents(docs: DataFrame, ranks_file: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenise documents and pack them into rows of at most ``length`` tokens.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        ranks_file: byte-level BPE rank file, at the same path on every machine.
            Defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
        length: tokens in a row.

    Returns:
        A row per packed sequence. ``input_ids`` holds little-endian ids, two
        bytes each if the vocabulary fits, else four. ``cu_seqlens`` are the
        cumulative segment lengths from 0. ``position_resets`` are the places
        where positions start again at 0. ``doc_ids`` and ``doc_offsets`` say for
        each segment which document it comes from and at which of its tokens it
        starts, so that every document can be put together again. An
        end-of-text id closes every document; a null or empty text is only that.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(path)
        ids, ids_of, gathered = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(tokenizer.encode(text.as_py() or ""))
                ids_of.append(doc)
                gathered += len(ids[-1])
                if gathered >= GATHERED_TOKENS:
                    yield from _packed_batch(ids, ids_of, length)
                    ids, ids_of, gathered = [], [], 0
        if ids:
            yield from _packed_batch(ids, ids_of, length)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)
