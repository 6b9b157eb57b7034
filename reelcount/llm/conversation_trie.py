"""Which conversations begin alike: the prefix trie of all conversations.

A node stands for the first ``depth`` turns of one or more conversations.  What
they share need be computed once only, so the trie says how much a model could
save by keeping the state of shared prefixes.

Most prefixes belong to one conversation.  A count-min sketch of all prefix
digests finds them: a counter never falls short of the true count, so an
estimate of one proves that a prefix occurs once, and its node is complete
where it is.  Only the other prefixes are shuffled and grouped exactly.

Sums over the subtree below a node need no walk through the tree.  Each node
is booked with the smallest of its conversations.  A subtree's nodes are then
those that its conversations hold from the node's depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcount.llm.tables import stored

_NONE = hashlib.sha256(b"").hexdigest()
_STRETCH = 4096
_SALTS = 8


def _plus(a: Column, b: Column) -> Column:
    return a + b


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _running(rows: DataFrame, part: Column, order: list[Column],
             totals: dict[str, tuple[Callable, Callable, Column]]) -> DataFrame:
    """Add running totals over each conversation's rows, up to and with the row itself.

    ``part`` cuts the order into stretches, so that a conversation of any
    length is spread over its stretches.  A total is given as (aggregate,
    how two of its values are combined, value).
    """
    data = rows.withColumn("_part", part)
    for name, (_, _, value) in totals.items():
        data = data.withColumn(f"_v_{name}", value)
    sums = data.groupBy("conv", "_part").agg(
        *[total(f"_v_{name}").alias(f"_s_{name}") for name, (total, _, _) in totals.items()])
    before = Window.partitionBy("conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv", "_part", *[
        F.coalesce(total(f"_s_{name}").over(before), F.lit(0).cast("long")).alias(f"_s_{name}")
        for name, (total, _, _) in totals.items()])
    upto = Window.partitionBy("conv", "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    data = data.select("*", *[total(f"_v_{name}").over(upto).alias(f"_l_{name}")
                              for name, (total, _, _) in totals.items()])
    return data.join(sums, ["conv", "_part"]).select(*rows.columns, *[
        both(F.col(f"_s_{name}"), F.col(f"_l_{name}")).alias(name)
        for name, (_, both, _) in totals.items()])


def prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str,
             text_col: str) -> DataFrame:
    """One row per conversation and depth from 1 on.

    ``(a, b)`` is the digest of the prefix, ``(pa, pb)`` that of the prefix one
    turn shorter; ``words`` counts the last turn's words, and ``last`` marks
    the whole conversation.  Texts are digested before anything is shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("x"), F.col("y")]
    part = F.coalesce(F.floor(F.col("turn") / _STRETCH), F.lit(-(1 << 62))).cast("long")
    placed = stored(_running(rows, part, order, {"depth": (F.sum, _plus, F.lit(1).cast("long"))})
                    .drop("turn", "role"), "turns")
    one = {n: F.xxhash64("depth", c) for n, c in (("a", "x"), ("b", "y"))}
    summed = _running(placed, F.floor(F.col("depth") / _STRETCH), [F.col("depth")],
                      {n: (F.bit_xor, _xor, c) for n, c in one.items()})
    ends = placed.groupBy("conv").agg(F.max("depth").alias("_end"))
    return summed.join(ends, "conv").select(
        "conv", "depth", "words", "a", "b", F.col("a").bitwiseXOR(one["a"]).alias("pa"),
        F.col("b").bitwiseXOR(one["b"]).alias("pb"), (F.col("depth") == F.col("_end")).alias("last"))


def counted_once(rows: DataFrame, most_bits: int = 28) -> tuple[np.ndarray, int]:
    """Count-min sketch of the prefixes: which counters were hit exactly once.

    Two rows of eight counters per prefix, but at most ``2 ** most_bits`` each
    (64 MB in all).  A fuller sketch proves less; it never proves anything
    wrong.  Returns the bits and the counters per row.
    """
    width = 1 << min(most_bits, max(15, (8 * rows.count()).bit_length()))
    hits = F.explode(F.array(F.pmod("a", F.lit(width)) + 1, F.pmod("b", F.lit(width)) + 1 + width))
    once = rows.select(hits.alias("at")).groupBy("at").count().where("count = 1")
    blocks = once.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros((2 * width >> 15, 4096), np.uint8)
    for block, found in blocks.toLocalIterator():
        bits[block - 1] = np.frombuffer(found, np.uint8)
    return bits.ravel(), width


def _screened(rows: DataFrame) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: the prefix, or the one before it, occurs once."""
    bits, width = counted_once(rows)
    sketch = rows.sparkSession.sparkContext.broadcast(bits)

    def alone(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = np.concatenate([a % width, b % width + width])
        hit = (sketch.value[at >> 3] >> (at & 7)) & 1
        return (hit[:len(a)] | hit[len(a):]).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, pa_, pb = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                             for c in ("a", "b", "pa", "pb"))
            below = batch.column(batch.schema.get_field_index("depth")).to_numpy() > 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(alone(a, b)), pa.array(below & alone(pa_, pb))],
                [*batch.schema.names, "alone", "parent_alone"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, alone boolean, parent_alone boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations ``conv`` that end at each node ``(a, b)``, in order.

    The ids are hashed as they stream by in sorted order, never gathered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                ["a", "b", "ends_sha256"])

        for batch in batches:
            a, b, conv = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            for i, j in zip([0, *cuts], [*cuts, len(a)]):
                if i == j:
                    continue
                ids = ",".join(map(str, conv[i:j].tolist())).encode()
                if node == (a[i], b[i]):
                    digest.update(b"," + ids)
                else:
                    if node is not None:
                        yield done()
                    node, digest = (a[i], b[i]), hashlib.sha256(ids)
        if node is not None:
            yield done()

    return (ends.select("a", "b", "conv").repartition("a", "b").sortWithinPartitions("a", "b", "conv")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """The nodes of the prefix trie.

    A turn is its role and text (NULL: empty).  Turns follow by ``turn_col``
    (integers, NULL first), those with equal numbers by role and digest.
    ``conversations`` may name more conversations, which have no turns and
    belong to the root only.  Conversation ids are integers and not NULL.

    Returns per node: ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (words that sharing the
    subtree's prefixes saves), and ``ends_sha256`` (of the sorted,
    comma-joined ids of the conversations that end there).  No
    conversations give no rows.
    """
    rows = stored(_screened(stored(prefixes(turns, conv_col, turn_col, role_col, text_col),
                                   "prefixes")), "screened")
    shared, single = rows.where("not alone"), rows.where("alone")

    ended = F.when(F.col("last"), F.col("conv"))
    nodes = shared.groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("conv", "depth", "words", "pa", "pb")],
        F.count(F.lit(1)).alias("n_convs"), F.count(ended).alias("_ends"), F.min(ended).alias("_end"))
    heads = single.where("not parent_alone")
    nodes = stored(nodes, "nodes")
    children = (nodes.select("pa", "pb").unionAll(heads.select("pa", "pb"))
                .groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
                   .withColumn("_saved", (F.col("n_convs") - 1) * F.col("words"))
                   .withColumn("_leaf", (F.col("n_children") == 0).cast("long")), "nodes")

    # What each conversation holds from a depth on, its own nodes only.
    held = (nodes.select("conv", "depth", "_saved", "_leaf")
            .unionAll(single.where("last").select("conv", "depth", F.lit(0).cast("long"),
                                                  F.lit(1).cast("long"))))
    zero = F.lit(0).cast("long")
    booked = (shared.select("conv", "depth", "a", "b", zero.alias("_saved"), zero.alias("_leaf"))
              .unionByName(held, allowMissingColumns=True)
              .groupBy("conv", "depth").agg(F.max("a").alias("a"), F.max("b").alias("b"),
                                            F.sum("_saved").alias("_saved"), F.sum("_leaf").alias("_leaf")))
    below = _running(booked, F.floor(-F.col("depth") / _STRETCH), [F.col("depth").desc()],
                     {"saved_tokens": (F.sum, _plus, F.col("_saved")),
                      "n_leaves": (F.sum, _plus, F.col("_leaf"))})
    below = below.where(F.col("a").isNotNull()).groupBy("a", "b").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    several = shared.where("last").join(
        nodes.where(F.col("_ends") > 1).select("a", "b"), ["a", "b"], "left_semi")
    ends = F.coalesce("ends_sha256", F.when(F.col("_ends") == 1, F.sha2(F.col("_end").cast("string"), 256)),
                      F.lit(_NONE))
    grouped = (nodes.join(below, ["a", "b"]).join(_end_digests(several), ["a", "b"], "left")
               .withColumn("ends_sha256", ends))

    one = F.lit(1).cast("long")
    own = (one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
           one.alias("n_leaves"), zero.alias("saved_tokens"),
           F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(F.lit(_NONE))
           .alias("ends_sha256"))
    columns = ["conv", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tails = single.where("parent_alone").select("conv", "depth", F.col("conv").alias("parent"), *own)

    # A prefix that many others continue is joined in several tasks.
    salt = F.pmod(F.xxhash64("a", "b"), F.lit(_SALTS))
    hanging = (grouped.select("a", "b", "pa", "pb", *columns)
               .unionByName(heads.select("a", "b", "pa", "pb", "conv", "depth", *own))
               .withColumn("_salt", salt))
    parents = nodes.where(F.col("n_children") > 0).select(
        F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("_salt"))
    linked = hanging.join(parents, ["pa", "pb", "_salt"], "left")

    known = rows.where("last").select("conv")
    every = known if conversations is None else known.unionAll(
        conversations.select(F.col(conv_col).cast("long").alias("conv"))).distinct()
    silent = every.join(known, "conv", "left_anti").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv")
    least, n_convs = every.agg(F.min("conv"), F.count(F.lit(1))).first()
    firsts = nodes.where("depth = 1").count() + single.where("depth = 1").count()
    saved, leaves = held.agg(F.sum("_saved"), F.sum("_leaf")).first()
    root = _end_digests(silent).agg(F.coalesce(F.max("ends_sha256"), F.lit(_NONE)).alias("ends_sha256"))
    root = root.where(F.lit(n_convs > 0)).select(
        F.lit(least).cast("long").alias("conv"), zero.alias("depth"),
        F.lit(None).cast("long").alias("parent"), *[
            F.lit(v).cast("long").alias(n) for n, v in
            (("n_convs", n_convs), ("n_children", firsts), ("n_leaves", leaves or 1),
             ("saved_tokens", saved or 0))], "ends_sha256")
    # A parent that is not among the shared prefixes belongs to the same conversation.
    parent = F.when(F.col("depth") == 1, F.lit(least).cast("long")).otherwise(
        F.coalesce("parent", "conv"))
    found = linked.select(*columns, parent.alias("parent")).unionByName(tails).unionByName(root)
    return found.select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
                        *columns[2:])
