"""Near-duplicate documents by MinHash signatures and an inverted join.

Every document becomes the set of its word shingles and a MinHash signature:
the smallest value of the set under each of ``coordinates`` hash functions.
Two sets of Jaccard similarity ``s`` agree in about ``s * coordinates`` of
them.  Documents are posted under their (coordinate, value) pairs, and pairs
of documents that collide in at least ``matches`` coordinates are candidates.

Two devices keep the join small.  *Prefix*: a pair with enough matches must
already meet within the first ``coordinates - matches + 1`` postings of both
documents, in any common order; ordered from the rarest value, the values
that a widely shared passage causes come last and are hardly ever posted.
*Skip*: the remaining coordinates are not merged as lists but looked up in
the two signatures.

Copies with equal sets are folded into one representative first.  Within a
posting list, documents are first compared with one leader only: the list's
smallest document, then, in lists that still hold several groups, one drawn
by hash, which differs from list to list.  Only the documents that this leaves
in different groups are compared with each other.  So a large group of near
copies costs a few comparisons per document, and no link between groups is
lost.  Candidates are confirmed on the full shingle sets.

Lists that are still crowded then hold documents that resemble each other, but
not enough.  Signatures cannot tell these pairs apart cheaply; for their
documents the same prefix rule is applied to the full sets, where it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import components, rows_of, stored
from reelcount.llm.words import (hashed_words, mix, slices, text_bytes, window_hashes)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Per document, the sorted distinct hashes of its word shingles.

    A document with fewer than ``size`` words has one shingle, its whole
    word sequence; one without words has none.
    """
    windows = window_hashes(words, size)
    out = []
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if j - i >= size:
            out.append(np.unique(windows[i: j - size + 1]))
        elif j > i:
            out.append(mix(window_hashes(words[i:j], j - i) + np.uint64(j - i)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Smallest 31-bit value of every (non-empty) set under each hash function."""
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sets), coordinates), np.uint64)
    row, most = 0, 1 << 15
    while row < len(sets):
        stop, total = row + 1, len(sets[row])
        while stop < len(sets) and total + len(sets[stop]) <= most:
            total += len(sets[stop])
            stop += 1
        values = sets[row] if stop == row + 1 else np.concatenate(sets[row:stop])
        starts = np.cumsum([0, *map(len, sets[row:stop - 1])])
        for k, factor in enumerate(factors):
            out[row:stop, k] = np.minimum.reduceat(values * factor, starts)
        row = stop
    return (mix(out) >> np.uint64(33)).astype(np.int32)


def _list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _digest(values: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit sums that tell sets apart."""
    with np.errstate(over="ignore"):
        return int(values.sum().view(np.int64)), int(mix(values).sum().view(np.int64))


def document_signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int,
                        coordinates: int) -> DataFrame:
    """Rows ``(doc, n_shingles, d1, d2, signature)``; the signature is NULL for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                words, bounds = hashed_words(data[offsets[i]:offsets[j]],
                                             offsets[i:j + 1] - offsets[i], lower=True)
                sets = shingle_sets(words, bounds, shingle)
                full = np.array([len(s) > 0 for s in sets])
                signs = np.zeros((0, coordinates), np.int32)
                if full.any():
                    signs = _signatures([s for s in sets if len(s)], coordinates)
                digests = np.array([_digest(s) for s in sets], np.int64).reshape(-1, 2)
                # Empty documents have no values: a list reaches up to the next one's start.
                starts = np.append(0, np.cumsum(full)).astype(np.int32) * coordinates
                lists = pa.ListArray.from_arrays(
                    pa.array(starts, mask=np.append(~full, False)), pa.array(signs.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests[:, 0]), pa.array(digests[:, 1]), lists],
                    ["doc", "n_shingles", "d1", "d2", "signature"])

    picked = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, "doc long, n_shingles long, d1 long, d2 long, "
                                  "signature array<int>")


def _full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """Rows ``(doc, shingles)`` with the whole set of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                words, bounds = hashed_words(data[offsets[i]:offsets[j]],
                                             offsets[i:j + 1] - offsets[i], lower=True)
                sets = shingle_sets(words, bounds, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j],
                     _list_array([s.view(np.int64) for s in sets], pa.int64())],
                    ["doc", "shingles"])

    return texts.select("doc", "text").mapInArrow(run, "doc long, shingles array<long>")


def _agreeing(pairs: DataFrame, signatures: DataFrame, matches: int) -> DataFrame:
    """Pairs whose signatures agree in at least ``matches`` coordinates."""
    left = signatures.select(F.col("doc").alias("a"), F.col("signature").alias("_sa"))
    right = signatures.select(F.col("doc").alias("b"), F.col("signature").alias("_sb"))
    same = F.aggregate(F.zip_with("_sa", "_sb", lambda x, y: (x == y).cast("int")),
                       F.lit(0), lambda total, x: total + x)
    return (pairs.join(right, "b").join(left, "a").where(same >= matches)
            .select("a", "b"))


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have the asked similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    sets = stored(_full_sets(rows_of(docs, wanted, "doc"), shingle), "shingles")
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_y"))
    common = F.size(F.array_intersect("_x", "_y"))
    union = F.size("_x") + F.size("_y") - F.col("_common")
    return (pairs.join(right, "b").join(left, "a").withColumn("_common", common)
            .where(F.lit(100).cast("long") * F.col("_common") >= F.lit(percent) * union)
            .select("a", "b"))


def _crowded_pairs(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of members of different groups that can have the asked similarity.

    With shingles ordered from the rarest, two sets of that similarity meet
    within the first ``1 - percent / 100`` of both, and enough of both is
    left after the first shingle that they share.
    """
    sets = _full_sets(rows_of(docs, members, "doc"), shingle)
    single = stored(sets.select("doc", F.size("shingles").alias("n"),
                                F.explode("shingles").alias("shingle")), "members")
    shared = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    ordered = (single.join(shared, "shingle").groupBy("doc", "n")
               .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("_t")))
    # Shingles that no other member has come first and use up the prefix.
    own = F.col("n") - F.size("_t")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    posted = (ordered.where(length > 0)
              .select("doc", "n", own.alias("own"),
                      F.posexplode(F.slice("_t", F.lit(1), length.cast("int"))).alias("at", "_p"))
              .select("doc", "n", "_p.shingle", (F.col("n") - F.col("own") - F.col("at")).alias("left"))
              .join(members, "doc"))
    a, b = (posted.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in
                                       ("doc", "n", "left", "group")]) for x in "ab")
    needed = (F.col("n_a") + F.col("n_b")) * F.lit(percent / (100 + percent)) - 1e-6
    return (a.join(b, "shingle").where((F.col("group_a") < F.col("group_b"))
                                       & (F.least("left_a", "left_b") >= needed))
            .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80, coordinates: int = 64,
                    matches: int = 36, few: int = 30) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked when their shingle sets (words lower-cased
    A-Z) have a Jaccard similarity of at least ``percent`` / 100.  Returns one
    row per document: ``id_col``, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable by links, its own included) and ``kept`` (true for
    that smallest document).  NULL and empty texts have no shingles and are
    linked with nothing; ids must be unique.  A pair at the very threshold is
    missed with a probability of about 1 in 100,000 (the chance of fewer than
    ``matches`` agreeing coordinates), never a wrong link.  Lists of more than
    ``few`` documents count as crowded.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = stored(document_signatures(docs, id_col, text_col, shingle, coordinates),
                    "signatures")
    copies = (signed.where(F.col("signature").isNotNull()).groupBy("n_shingles", "d1", "d2")
              .agg(F.min("doc").alias("rep"), F.count(F.lit(1)).alias("_copies")))
    single = stored(signed.join(copies.select(F.col("rep").alias("doc")), "doc", "left_semi")
                    .select("doc", "signature"), "representatives")

    token = F.shiftleft(F.col("_at").cast("long"), 32).bitwiseOR(F.col("_value").cast("long"))
    tokens = single.select("doc", F.posexplode("signature").alias("_at", "_value")).select(
        "doc", token.alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Values held by one document come first in the order, so they only use up the prefix.
    ordered = (tokens.join(shared, "token").groupBy("doc")
               .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("_t")))
    length = F.size("_t") - F.lit(matches - 1)
    postings = stored(ordered.where(length > 0)
                      .select("doc", F.explode(F.slice("_t", F.lit(1), length)).alias("_p"))
                      .select("doc", "_p.token"), "postings")

    def confirmed(pairs: DataFrame) -> DataFrame:
        close = stored(_agreeing(pairs.distinct(), single, matches), "candidates")
        return stored(_confirmed(close, texts, shingle, percent), "links")

    def open_lists(links: DataFrame) -> DataFrame:
        """Postings, with the documents' groups, of the values that several groups hold."""
        grouped = stored(postings.join(components(links), F.col("doc") == F.col("node"), "left")
                         .select("doc", "token", F.coalesce("component_id", "doc").alias("group")),
                         "grouped")
        several = (grouped.groupBy("token").agg(F.min("group").alias("_low"),
                                                F.max("group").alias("_high"))
                   .where(F.col("_low") < F.col("_high")).select("token"))
        return stored(grouped.join(several, "token", "left_semi"), "open")

    first = postings.groupBy("token").agg(F.min("doc").alias("a"))
    links = confirmed(postings.join(first, "token").where(F.col("doc") > F.col("a"))
                      .select("a", F.col("doc").alias("b")))

    lists = open_lists(links).withColumn("_draw", F.xxhash64("doc", "token"))
    drawn = lists.groupBy("token").agg(F.min("_draw").alias("_draw"))
    leaders = lists.join(drawn, ["token", "_draw"]).select(
        "token", F.col("doc").alias("_leader"), F.col("group").alias("_of"))
    links = links.unionByName(confirmed(
        lists.join(leaders, "token").where(F.col("group") != F.col("_of"))
        .select(F.least("doc", "_leader").alias("a"), F.greatest("doc", "_leader").alias("b"))))

    lists = open_lists(links)
    crowded = lists.groupBy("token").count().where(F.col("count") > few).select("token")
    quiet = lists.join(crowded, "token", "left_anti")
    other = quiet.select("token", F.col("doc").alias("b"), F.col("group").alias("_gb"))
    pairs = (quiet.select("token", F.col("doc").alias("a"), F.col("group").alias("_ga"))
             .join(other, "token").where(F.col("_ga") < F.col("_gb"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    links = links.unionByName(confirmed(pairs))
    members = lists.join(crowded, "token", "left_semi").select("doc", "group").distinct()
    links = links.unionByName(_confirmed(
        stored(_crowded_pairs(texts, stored(members, "crowded"), shingle, percent), "candidates"),
        texts, shingle, percent))
    groups = components(links)

    members = copies.join(groups, F.col("rep") == F.col("node"), "left").select(
        F.col("n_shingles").alias("_n"), F.col("d1").alias("_d1"), F.col("d2").alias("_d2"),
        F.coalesce("component_id", "rep").alias("_group"))
    same_set = ((F.col("n_shingles") == F.col("_n")) & (F.col("d1") == F.col("_d1"))
                & (F.col("d2") == F.col("_d2")) & F.col("signature").isNotNull())
    found = signed.join(members, same_set, "left")
    label = F.coalesce("_group", "doc")
    return found.select(F.col("doc").alias(id_col), "n_shingles", label.alias("component_id"),
                        (label == F.col("doc")).alias("kept"))
