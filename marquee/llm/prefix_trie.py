"""A trie of how conversations begin, with totals of every subtree.

Each distinct sequence of first turns is a node; the conversations that start with it are its
members. Sequences that many conversations share need to be stored, or run through a model,
only once: ``saved_tokens`` tells what sharing saves in a subtree, in characters of text.

A node is named by the XOR of 128-bit hashes of its turns and their places, so that a node's
parent is known without a look at other rows. Totals roll up in bands of ``band`` levels. A node
adds its own values to its ancestors within its band only, at most ``band`` of them. The totals
of the topmost nodes of all bands are completed first, by jumps that double in length, and
enter the band above as values of their parent. A trie of depth d thus takes log2(d / band)
rounds. Turns of one conversation are numbered and hashed in chunks, so that a very long one is
dealt over many tasks.

Defined results: turns come in order of ``turn``, NULL first, equal ones by their hash; NULL
roles and texts are empty; rows without conv_id are left out; repeated rows are further turns;
conversations without turns are members of the root; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import join_unique

#: Levels over which a node adds its values to each ancestor.
BAND = 8
#: Values of ``turn`` (as a power of two) that are numbered in one task.
CHUNK_BITS = 12
#: Member ids that are joined into one text before they are hashed in order.
IDS = 4_096


def _running(
    rows: DataFrame, order: list[str], columns: list[str], total: Callable[[str], Column], both: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace ``columns`` by their totals over the conversation up to each row, chunk by chunk."""
    chunk = ["conv_id", "chunk"]
    so_far = Window.partitionBy(*chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*chunk).agg(*[total(c).alias(c) for c in columns])
    before = sums.select(*chunk, *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    out = rows.withColumns({c: total(c).over(so_far) for c in columns}).join(before, chunk)
    return out.withColumns({c: both(F.col(c), F.col(f"{c}_before")) for c in columns}).drop(*[f"{c}_before" for c in columns])


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``depth``, a turn's number in its conversation from 1, and ``chunk``."""
    chunk = F.coalesce(F.shiftright(F.col("turn").cast("long"), CHUNK_BITS), F.lit(-(1 << 62)))
    rows = turns.where(F.col("conv_id").isNotNull()).withColumns({"chunk": chunk, "depth": F.lit(1).cast("long")})
    return _running(rows, order, ["depth"], F.sum, lambda a, b: a + b)


def _steps(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, chars): the nodes that each conversation passes after the root."""
    words = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), *words).alias("one"), F.xxhash64(F.lit(2), *words).alias("two"), F.length(words[1]).alias("chars"),
    )
    placed = number_turns(rows, ["turn", "one", "two"]).withColumns(
        {"a": F.xxhash64("depth", "one"), "b": F.xxhash64("depth", "two")}
    ).withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    keyed = _running(placed, ["depth"], ["a", "b"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    parent = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    return keyed.select("conv_id", "depth", F.struct("a", "b").alias("key"), parent.alias("parent"), "chars")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted member ids of each node into texts of bounded length."""
    for batch in batches:
        rows, last = [], None
        for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if key != last or len(rows[-1]["ids"]) == IDS:
                rows.append({"key": key, "first": conv, "ids": []})
                last = key
            rows[-1]["ids"].append(str(conv))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r["key"] for r in rows], batch.column("key").type), pa.array([r["first"] for r in rows], pa.int64()),
             pa.array([",".join(r["ids"]) for r in rows], pa.string())],
            ["key", "first", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member ids, block by block."""
    last, digest, kind = None, hashlib.sha256(), None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        kind, done = batch.column("key").type, []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key != last:
                done += [row()] if last else []
                last, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if last:
        yield row()


def _ends(steps: DataFrame) -> DataFrame:
    """(key, ends_sha256): a digest of the ids of the conversations that end at a node."""
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("last.key", "conv_id")
    kind = "key struct<a:bigint,b:bigint>"
    blocks = last.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _blocks, f"{kind}, first long, ids string"
    )
    return blocks.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digests, f"{kind}, ends_sha256 string")


def _complete(roots: DataFrame, rounds: int) -> DataFrame:
    """Add to the totals of each band's topmost nodes those of all bands below."""
    values = ["n_leaves", "saved_tokens"]
    for _ in range(rounds):
        added = roots.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        further = join_unique(
            roots.where("up IS NOT NULL").select("key", "up"), roots.select(F.col("key").alias("up"), F.col("up").alias("next")), "up"
        )
        roots = (
            roots.join(added, "key", "left").join(further.select("key", "next"), "key", "left")
            .select("key", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])
            .checkpoint()
        )
    return roots


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names further conversations, which may have no turns. Returns
    conv_id (the node's smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (over the subtree: members but one,
    times the characters of the node's last text) and ends_sha256 (of the ids of the members
    that end here, ascending and joined by commas).
    """
    steps = _steps(turns)
    ids = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), none.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).alias("chars"),
    )
    steps = steps.unionByName(roots).checkpoint()
    # The ancestors of a node within its band lie in the same group of at most ``band`` rows.
    bands = steps.groupBy("conv_id", F.expr(f"depth div {band}")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "key", "parent", "chars"))).alias("steps")
    )
    passed = bands.select("conv_id", F.col("steps.key").alias("keys"), F.posexplode("steps").alias("at", "step")).select(
        "conv_id", "step.*", F.slice("keys", F.lit(1), F.col("at") + 1).alias("above")
    )
    nodes = (
        passed.groupBy("key")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
             *[F.first(c).alias(c) for c in ("depth", "parent", "chars", "above")])
        .checkpoint()
    )
    below = nodes.where("depth > 0")
    children = below.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("above").alias("parent_above"))
    known = join_unique(below.select("key", "parent"), parents, "parent").drop("parent")
    nodes = (
        nodes.join(children, "key", "left").join(known, "key", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
        .checkpoint()
    )
    values = ["n_leaves", "saved_tokens"]
    added = nodes.select(F.explode("above").alias("key"), *values)
    last_band = (nodes.agg(F.max("depth")).first()[0] or 0) // band
    if last_band:
        of_band = nodes.groupBy(F.col("above")[0].alias("key")).agg(*[F.sum(v).alias(v) for v in values])
        tops = nodes.where(F.col("depth") % band == 0)
        complete = _complete(tops.select("key", F.col("parent_above")[0].alias("up")).join(of_band, "key").checkpoint(), last_band.bit_length())
        added = added.unionByName(
            tops.where("depth > 0").select("key", "parent_above").join(complete, "key").select(F.explode("parent_above").alias("key"), *values)
        )
    totals = added.groupBy("key").agg(*[F.sum(v).alias(v) for v in values])
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.drop(*values).join(totals, "key").join(_ends(steps), "key", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values, F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
    )
