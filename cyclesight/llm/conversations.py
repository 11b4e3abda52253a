"""Prefix trie of conversations: what they share from their first turn on.

A node stands for one sequence of turns that some conversation starts with. Serving or
training on conversations in trie order computes shared beginnings once.

Every prefix gets a chained digest. A count-min sketch (Cormode and Muthukrishnan, 2005)
of the digests never counts too low, so an estimate of one proves that a single conversation
has the prefix. Such tails, the bulk of most collections, become nodes where they stand. Only
prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored

#: Rows of the sketch; each has its own hash function.
SKETCH_ROWS = 4
#: Largest number of cells in a row of the sketch, which then takes 32 MB. With more prefixes than
#: that, more unshared ones are shuffled; the result is the same.
MOST_CELLS = 1 << 21
#: Cells that travel together when sketches are added up.
SLICE = 1 << 14
#: Conversations of one shared prefix that are handled together.
PART_ROWS = 10_000

ROOT = bytes(16)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _cells(digests: pa.Array, cells: int) -> np.ndarray:
    """Places of 16-byte digests in the flattened sketch, a row for each of its rows."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    steps = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    mixed = halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))
    return (mixed >> np.uint64(20)) % np.uint64(cells) + steps * np.uint64(cells)


def sketch_digests(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch of the column ``node``: each task counts its rows, then the tasks' counts are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * cells, np.int32)
        for batch in batches:
            if len(batch):
                np.add.at(counts, _cells(batch.column(0), cells).ravel(), 1)
        slices = counts.reshape(-1, min(SLICE, cells))
        used = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([slices[i].tobytes() for i in used], pa.binary())], ["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(min(SLICE, cells), np.int32)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    merged = prefixes.select("node").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema)
    sketch = np.zeros((SKETCH_ROWS * cells // min(SLICE, cells), min(SLICE, cells)), np.int32)
    for at, counts in merged.toLocalIterator():
        sketch[at] = np.frombuffer(counts, np.int32)
    return sketch.ravel()


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: ``conv_id``, ``depth`` from 1, ``last``, ``chars``, and the digests
    ``parent`` and ``node`` of the turns before it and up to it.

    Texts are replaced by digests before the shuffle. A conversation passes through one task in
    order, and only its latest digest is kept there.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's digest has a fixed length, so that role and text can't run into each other.
    content = F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.length(text).cast("long").alias("chars")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content")
    placed = rows.select(
        "conv_id", F.row_number().over(order).cast("long").alias("depth"), F.lead("chars").over(order).isNull().alias("last"), "chars", "content"
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            parents, nodes = [], []
            for depth, content in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist(), strict=True):
                parents.append(ROOT if depth == 1 else node)
                node = hashlib.blake2b(parents[-1] + content, digest_size=16).digest()
                nodes.append(node)
            columns = [*batch.columns[:4], pa.array(parents, pa.binary()), pa.array(nodes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "last", "chars", "parent", "node"])

    return placed.mapInArrow(chain, "conv_id long, depth long, last boolean, chars long, parent binary, node binary")


def id_list_digests(ids: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of its ids in ascending order, comma-joined.

    Ids are first joined in blocks of up to 4,096 neighbouring numbers, wherever their rows are.
    The digest then takes a node's blocks one by one, so no list is ever held whole.
    """
    listed = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")))
    blocks = ids.groupBy("node", F.shiftright("conv_id", 12).alias("block")).agg(listed.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            nodes, digests = [], []
            for at, block in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if at == node:
                    running.update(b"," + block.encode())
                    continue
                if running:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = at, hashlib.sha256(block.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    together = blocks.repartition("node").sortWithinPartitions("node", "block")
    return together.mapInArrow(digest, "node binary, ends_sha256 string")


def _shared_nodes(rows: DataFrame, root: Column) -> DataFrame:
    """Exact nodes of prefixes that may be shared, from one row for each conversation and depth.

    The conversation with the smallest id owns a node. What a node adds to its subtree is
    carried up the turns of its owner, so that no step depends on the depth of the trie.
    """
    parts = F.ceil(F.col("seen") / PART_ROWS).cast("int")
    # An estimate depends on the digest alone: both sides agree on the parts of a large group.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("conv_id"), parts).cast("int"))
    groups = rows.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.sum(F.col("last").cast("long")).alias("n_ends"), F.max(parts).alias("parts")
    )
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = F.col("owner") == F.col("conv_id")
    child_row = F.lag("depth").over(up) == F.col("depth") + 1
    parent_row = F.lead("depth").over(up) == F.col("depth") - 1
    # Turns without a row here were proven to belong to this conversation alone.
    child = F.when(F.col("last"), F.lit(False)).when(child_row, F.lag(own).over(up)).otherwise(F.lit(True))
    leaf = F.first(F.when(F.col("last"), own & (F.col("n_ends") == F.col("n_convs"))).otherwise(F.lit(True))).over(up)
    parent = F.when(F.col("depth") == 1, root).when(parent_row, F.lead("owner").over(up)).otherwise(F.col("conv_id"))
    saved = F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(up)
    facts = rows.join(groups, ["node", "part"]).select(
        "node",
        "depth",
        "owner",
        "n_convs",
        F.when(own, parent).alias("parent"),
        child.cast("long").alias("child"),
        leaf.cast("long").alias("leaf"),
        saved.alias("saved"),
    )
    return facts.groupBy("node").agg(
        F.min("owner").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.max("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, as nodes of a trie.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the order of their number,
            null first; equal numbers by a digest of role and text. A null role or text is
            an empty one. Repeated rows are repeated turns. Rows without a conv_id are left out,
            and columns of other names are ignored.
        conversations: all ``conv_id``; those without turns end at the root.

    Returns:
        One row per node. The smallest member ``conv_id`` and the ``depth`` name it; its last turn is
        that member's turn number ``depth``. ``parent_conv_id`` with depth - 1 names its parent. ``n_convs``
        counts its members, ``n_children`` its children, ``n_leaves`` the childless nodes of its subtree.
        ``saved_tokens``: characters that its subtree's turns need not be read again. ``ends_sha256``: digest
        of the ascending ids that end here. Without any conversation there is no node, not even a root.
    """
    spark = turns.sparkSession
    prefixes = stored(conversation_prefixes(turns), "prefixes")
    rows, first, whole = prefixes.agg(F.count("*"), F.min("conv_id"), F.sum(F.col("last").cast("long"))).first()
    ids = (conversations if conversations is not None else turns).where("conv_id is not null")
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    turnless = stored(ids.join(prefixes.where("last").select("conv_id"), "conv_id", "left_anti"), "turnless")
    empty, first_empty = turnless.agg(F.count("*"), F.min("conv_id")).first()
    if not rows and not empty:
        return spark.createDataFrame([], NODES)
    smallest = min(x for x in (first, first_empty) if x is not None)
    cells = min(MOST_CELLS, max(1 << 12, 1 << (2 * rows).bit_length()))
    shared = spark.sparkContext.broadcast(sketch_digests(prefixes, cells))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                node, parent = (shared.value[_cells(batch.column(c), cells).astype(np.int64)].min(axis=0) for c in ("node", "parent"))
                alone = (node == 1) & ((parent == 1) | (batch.column("depth").to_numpy() == 1))
                columns = [*batch.columns, pa.array(node), pa.array(alone)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "seen", "alone"])

    columns = "conv_id long, depth long, last boolean, chars long, parent binary, node binary, seen int, alone boolean"
    screened = stored(prefixes.mapInArrow(estimate, columns).drop("parent"), "screened-prefixes")
    maybe = screened.where("not alone").drop("alone")
    ends = maybe.where("last").select("node", "conv_id").unionByName(turnless.select(F.lit(ROOT).alias("node"), "conv_id"))
    digests = stored(id_list_digests(ends), "ends")
    nodes = stored(_shared_nodes(maybe, F.lit(smallest)), "shared-nodes")

    nothing = F.sha2(F.lit(""), 256)
    tails = screened.where("alone").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == 1, smallest).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    grouped = nodes.join(digests, "node", "left").select(*tails.columns[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    top = nodes.select("depth", "n_leaves", "saved_tokens").unionByName(tails.select("depth", "n_leaves", "saved_tokens"))
    children, leaves, saved = top.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    named = digests.where(F.col("node") == F.lit(ROOT)).first()
    end = named["ends_sha256"] if named else hashlib.sha256(b"").hexdigest()
    root = (smallest, 0, None, (whole or 0) + empty, children, leaves or 1, saved or 0, end)
    return spark.createDataFrame([root], NODES).unionByName(grouped).unionByName(tails)
