"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each is the majority vote of that bit over
the hashes of its word shingles. Two fingerprints that differ in at most four
bits differ in at most four of their eight bytes, so they share at least four
bytes in place. That guarantee drives the search:

* Index: any four of the eight byte positions hold one of 20 position triples
  (Turan's system), so two close fingerprints meet in a posting list keyed by
  a triple of positions and the bytes found there. Lists are 2**24 times
  shorter than the table, where lists of single bytes are only 2**8 times shorter.
* Count filter: the bytes that a pair shares in place are tallied; fewer than
  four rule it out.
* Verification: the differing bits are counted.

Within a list only a spanning forest of the links is kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclesight.llm.components import connected_components
from cyclesight.llm.tables import stored, text_bytes

HASH_SEED = 42
#: Rows of one posting list that meet in one place; longer lists are dealt out in pairs of blocks.
BLOCK_ROWS = 4096
#: Lists up to this length are compared by shifting whole columns.
SHORT_LIST = 8


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text over its lower-cased (A-Z) words.

    Words are split at ASCII white space. Repeated shingles vote each time.
    Fewer words than a shingle vote as one; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, *others: Column) -> DataFrame:
    """``doc_id``, the ``others`` and ``fp`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col("doc_id").cast("long"), *others, text_bytes())
    kept = rows.dtypes[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(x.as_py(), shingle) for x in batch.columns[-1]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fps.view(np.int64))], [*(name for name, _ in kept), "fp"])

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in [*kept, ("fp", "long")]))


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions hold one.

    Positions fall into three classes; a triple lies in one class, or has two
    positions in a class and one in the next.
    """
    kind = [p % 3 for p in range(8)]

    def held(triple: tuple[int, ...]) -> bool:
        counts = [sum(kind[p] == c for p in triple) for c in range(3)]
        return any(counts[c] == 3 or counts[c] == 2 and counts[(c + 1) % 3] == 1 for c in range(3))

    return [t for t in combinations(range(8), 3) if held(t)]


def _posting_keys(fp: Column) -> Column:
    byte = [F.shiftrightunsigned(fp, 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    return F.array(
        *[
            F.lit(k << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
            for k, (a, b, c) in enumerate(position_triples())
        ]
    )


def _close(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Pairs that share enough bytes in place and differ in at most ``bits`` bits."""
    differing = np.atleast_1d(a ^ b).view(np.uint64)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - bits
    near[near] = np.bitwise_count(differing[near]) <= bits
    return near


def _long_list(fp: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row of one list to the smallest id it reaches inside the list.

    Rows leave the pool as soon as they are reached, so a dense group of near
    copies costs about as many comparisons as it has rows.
    """
    root = ids.copy()
    pool = np.arange(len(fp))
    while len(pool):
        reached, pool = [pool[:1]], pool[1:]
        frontier = list(reached[0])
        while frontier and len(pool):
            near = _close(fp[pool], fp[frontier.pop()], bits)
            if near.any():
                reached.append(pool[near])
                frontier.extend(pool[near])
                pool = pool[~near]
        members = np.concatenate(reached)
        root[members] = ids[members].min()
    moved = root != ids
    return ids[moved], root[moved]


def _list_links(key: np.ndarray, fp: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the posting lists of a block of rows sorted by list."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    lengths = np.diff(np.append(starts, len(key)))
    out = []
    short = np.repeat(lengths <= SHORT_LIST, lengths)
    for shift in range(1, SHORT_LIST):
        at = np.flatnonzero((key[shift:] == key[:-shift]) & short[shift:])
        at = at[_close(fp[at], fp[at + shift], bits)] if len(at) else at
        out.append((ids[at], ids[at + shift]))
    for start, length in zip(starts[lengths > SHORT_LIST], lengths[lengths > SHORT_LIST], strict=True):
        out.append(_long_list(fp[start : start + length], ids[start : start + length], bits))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def close_links(nodes: DataFrame, bits: int = 4) -> DataFrame:
    """Links that connect all fingerprints at most ``bits`` (up to 4) bits apart.

    ``nodes`` has one row per distinct fingerprint ``fp`` with its ``id``. The
    links ``u``, ``v`` span the same components as all close pairs would.
    """
    postings = nodes.select("id", "fp", F.explode(_posting_keys(F.col("fp"))).alias("key"))
    long_lists = postings.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(1)).cast("int")
    dealt = (
        postings.join(long_lists, "key", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select(
            (F.col("key") * 2**32 + F.least("own", "other") * 65536 + F.greatest("own", "other")).alias("key"),
            "fp",
            "id",
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            key, fp, ids = (np.concatenate((a, c.to_numpy(zero_copy_only=False))) for a, c in zip(rest, batch.columns, strict=True))
            last = np.searchsorted(key, key[-1]) if len(key) else 0
            rest = [key[last:], fp[last:], ids[last:]]
            if last:
                u, v = _list_links(key[:last], fp[:last], ids[:last], bits)
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
        if len(rest[0]):
            u, v = _list_links(*rest, bits)
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at ``bits`` or fewer differing bits.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        shingle: words per shingle.
        bits: largest distance of a link, up to 4.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
        digits) and ``component_id``, the smallest doc_id reachable over links.
        Null and empty texts have fingerprint zero and link like any other.
        Rows with a null doc_id take part, but never name a component; without
        another id in reach their component_id is null. Texts alone make links: rows
        that share a doc_id but not their text may be in different components.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    found = connected_components(close_links(nodes.select("fp", F.col("fp").alias("id")), bits))
    members = nodes.join(found, nodes["fp"] == found["node"], "left").select("fp", "id", F.coalesce("component", "fp").alias("component"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = stored(members.join(smallest, "component").select("fp", "component_id"), "fingerprint-classes")
    return marked.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays.

    Keeps the columns of ``docs``. Groups are made of texts alone, so rows that
    share a doc_id, or have none, stay if their texts differ. A row with a null
    doc_id gives way to one with an id. Of rows that repeat both doc_id and
    text one stays.
    """
    text_key = F.md5(F.coalesce(text_bytes(), F.lit(b""))).alias("text_key")
    row_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    nodes = stored(
        fingerprints(docs, shingle, text_key).groupBy("fp").agg(F.min(row_key).alias("first")), "fingerprint-nodes"
    )
    found = connected_components(close_links(nodes.select("fp", F.col("fp").alias("id")), bits))
    kept = (
        nodes.join(found, nodes["fp"] == found["node"], "left")
        .groupBy(F.coalesce("component", "fp").alias("component"))
        .agg(F.min("first").alias("row_key"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), text_key)
    return rows.select("doc", row_key.alias("row_key")).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
