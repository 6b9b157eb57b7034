"""Language-model scores from a probabilistic suffix tree over words.

A text is a sequence of tokens, its words (lower-cased A-Z) and one end.  The
next token depends on the longest context, up to three preceding words, that
the tree retains.  Every context whose continuations occur ``least`` times
is a candidate, and is retained when a divergence test shows that it predicts
the next token better than the same context without its oldest word.  The
distribution in every state is smoothed with that of its suffix, by absolute
discounting; the root has the word frequencies, and its discounts go to one
symbol that stands for any unknown word.

The tree grows with the corpus, so it is a table.  The log probability of a
token is written as a sum: the weight of the word, of every retained context
before it, and of every counted sequence that it ends.  A text's score is then
the sum of the weights of its keys.  Frequent keys, whose number is bounded by
their share of the corpus, are sent to all tasks; the others are looked up in
ranges of the table, to which each stretch of text sends its keys once, packed.
Bit maps of bounded size leave out most keys that the tables do not have.
A crowded bit map lets more keys through, and never drops one that is needed.

Most sequences are too rare to matter.  Before they are counted exactly, they
are counted by hash: a counter that stays below ``least`` over all texts proves
that none of its sequences reaches it, so that only the others are shuffled.
Sequences of common words travel as the numbers of their words, two bytes each,
sorted and packed; only those with other words need hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import stored
from reelcount.llm.words import (hashed_words, joined_hashes, slices, text_bytes,
                                 window_hashes)

DEPTH = 3
#: What every counted sequence gives up for those that are not.
DISCOUNT = 0.7
END = np.uint64(0x454E44)
#: Tells the key of a context from that of the same words as a sequence.
CONTEXT = 0x2545F4914F6CDD1D
#: Bit maps have up to 2 ** MAP_BITS words of 64 bits, in which a key sets up to MARKS bits.
MAP_BITS = 22
MARKS = 3
#: Hashed counters: at most 2 ** COUNTER_BITS, in blocks of 2 ** BLOCK_BITS.
COUNTER_BITS = 30
BLOCK_BITS = 20
#: Rare keys are looked up in at least 2 ** RANGE_BITS ranges of about RANGE_KEYS keys.
RANGE_BITS = 4
RANGE_KEYS = 1 << 20
#: Common words have numbers of 16 bits and at least this share of all tokens.
COMMON_SHARE = 2e-6
#: Odd factor that spreads the codes of sequences evenly.
SPREAD = 0x9E3779B97F4A7C15


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows with an end token after each row, and the rows' bounds."""
    words, bounds = hashed_words(data, offsets, lower=True)
    out = np.full(len(words) + len(bounds) - 1, END, np.uint64)
    bounds = bounds + np.arange(len(bounds))
    inside = np.ones(len(out), dtype=bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words
    return out, bounds


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def token_counts(texts: DataFrame) -> DataFrame:
    """Rows ``(token, n)`` over the text column ``text``, summed per task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(keys), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:i + (1 << 16)].view(np.int64)),
                     pa.array(counts[i:i + (1 << 16)])], ["token", "n"])

        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for i, j in slices(offsets):
                tokens, _ = token_stream(data[offsets[i]:offsets[j]],
                                         offsets[i:j + 1] - offsets[i])
                k, c = _sums(tokens)
                keys, counts = _sums(np.concatenate([keys, k]), np.concatenate([counts, c]))
                if len(keys) > 1_500_000:
                    yield from rows(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        yield from rows(keys, counts)

    return (texts.select("text").mapInArrow(run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def bit_map(keys: DataFrame) -> np.ndarray:
    """Bit map of the column ``key``, for ``may_have``; 16 bits a key or more where it can grow."""
    words = (keys.select(F.shiftrightunsigned("key", 64 - MAP_BITS).alias("at"),
                         F.expr(" | ".join(f"shiftleft(1L, CAST(shiftright(key, {6 * k}) & 63 AS INT))"
                                           for k in range(MARKS))).alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    # Many keys share their place among the words; their number follows from the empty places.
    empty = max(1 - words.num_rows / (1 << MAP_BITS), 1e-9)
    number = int(-math.log(empty) * (1 << MAP_BITS))
    size = min(MAP_BITS, max(1, number.bit_length() - 2))
    out = np.zeros(1 << size, np.uint64)
    np.bitwise_or.at(out, words.column("at").to_numpy() >> (MAP_BITS - size),
                     words.column("bits").to_numpy().view(np.uint64))
    return out


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be in the bit map: always true for those that are."""
    size = len(bits).bit_length() - 1
    words = bits[keys >> np.uint64(64 - size)]
    found = words >> (keys & np.uint64(63))
    for k in range(1, MARKS):
        found &= words >> (keys >> np.uint64(6 * k) & np.uint64(63))
    return (found & np.uint64(1)).astype(bool)


def _sequences(texts: pa.RecordBatch, held: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Add a batch's tokens to ``held``, and give them out in stretches of a few million."""
    data, offsets = text_bytes(texts.column(0))
    for i, j in slices(offsets):
        held.append(token_stream(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])[0])
        if sum(map(len, held)) > 3_000_000:
            yield np.concatenate(held)
            held.clear()


def _places(tokens: np.ndarray, size: int, contexts: np.ndarray, tails: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size - 1`` tokens, where sequences that can matter start
    among them, and the hashes of those sequences."""
    parts = tokens
    for _ in range(size - 2):
        parts = window_hashes(parts, 2)
    n = max(len(parts) - 1, 0)
    inside = np.ones(n, dtype=bool)
    for k in range(size - 1):
        inside &= tokens[k:k + n] != END
    start = np.flatnonzero(inside)
    start = start[may_have(tails, parts[start + 1])]
    start = start[may_have(contexts, parts[start])]
    return parts, start, window_hashes(parts, 2)[start]


def frequent_counters(texts: DataFrame, size: int, maps, least: int, bits: int) -> np.ndarray:
    """Bit map of the ``2 ** bits`` hashed counters that reach ``least`` over all texts.

    A stretch of text sends its sorted counter numbers as differences,
    compressed, which takes little more than a byte per sequence.
    """
    def count(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = _places(tokens, size, *maps.value)[2] >> np.uint64(64 - bits)
        at = np.sort(at.astype(np.uint32))
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[:len(at)])
        times = np.minimum(np.diff(np.append(first, len(at))), 255).astype(np.uint8)
        at, pack = at[first], zstandard.ZstdCompressor(level=1).compress
        cuts = np.searchsorted(at, np.arange(0, (1 << bits) + 1, 1 << BLOCK_BITS))
        blocks = np.flatnonzero(np.diff(cuts))
        spans = [(cuts[b], cuts[b + 1]) for b in blocks]
        yield pa.RecordBatch.from_arrays([
            pa.array(blocks, pa.int32()),
            pa.array([pack(np.diff(at[i:j], prepend=np.uint32(b << BLOCK_BITS)).tobytes())
                      for b, (i, j) in zip(blocks.tolist(), spans)], pa.binary()),
            pa.array([pack(times[i:j].tobytes()) for i, j in spans], pa.binary())],
            ["block", "steps", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for tokens in _sequences(batch, held):
                yield from count(tokens)
        if held:
            yield from count(np.concatenate(held))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums, unpack = None, None, zstandard.ZstdDecompressor().decompress

        def done() -> pa.RecordBatch:
            found = np.packbits(sums >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([found])],
                                              ["block", "bits"])

        for batch in batches:
            for b, steps, times in zip(*(c.to_pylist() for c in batch.columns)):
                if b != block:
                    if block is not None:
                        yield done()
                    block, sums = b, np.zeros(1 << BLOCK_BITS, np.int64)
                sums[np.cumsum(np.frombuffer(unpack(steps), np.uint32))] += np.frombuffer(
                    unpack(times), np.uint8)
        if block is not None:
            yield done()

    found = (texts.select("text").mapInArrow(run, "block int, steps binary, times binary")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(add, "block int, bits binary").toArrow())
    out = np.zeros((1 << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, found_bits in zip(found.column("block").to_pylist(), found.column("bits")):
        out[block] = np.frombuffer(found_bits.as_buffer(), np.uint8)
    return out.ravel()


class CommonWords:
    """Up to 2 ** 16 frequent words, numbered, so that sequences of them have short codes."""

    def __init__(self, words: np.ndarray):
        """``words`` are hashes, the most frequent last."""
        self.words = words[-(1 << 16):]
        # Where two words share a slot, the more frequent one has it.
        self.slots = np.zeros(1 << 20, np.uint16)
        self.slots[self.words >> np.uint64(44)] = np.arange(len(self.words), dtype=np.uint16)

    def numbers(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each token, and whether it has one."""
        if not len(self.words):
            return np.zeros(len(tokens), np.uint16), np.zeros(len(tokens), dtype=bool)
        numbers = self.slots[tokens >> np.uint64(44)]
        return numbers, self.words[numbers] == tokens

    def codes(self, numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Codes of the sequences of ``size`` tokens from ``starts``."""
        codes = numbers[starts].astype(np.uint64)
        for k in range(1, size):
            codes = codes << np.uint64(16) | numbers[starts + k]
        return codes

    def hashes(self, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the coded sequences, of their contexts and of their tails."""
        parts = [self.words[codes >> np.uint64(16 * k) & np.uint64(0xFFFF)]
                 for k in reversed(range(size))]
        while len(parts) > 2:
            parts = [joined_hashes(a, b) for a, b in zip(parts, parts[1:])]
        return joined_hashes(*parts), *parts


def common_words(counted: DataFrame, total: int) -> CommonWords:
    """The common words of the counted tokens."""
    found = counted.where(F.col("n") >= COMMON_SHARE * total).toArrow()
    words = found.column("token").to_numpy().view(np.uint64)
    return CommonWords(words[np.lexsort((words, found.column("n").to_numpy()))])


def spread(codes: np.ndarray, size: int, back: bool = False) -> np.ndarray:
    """Codes of ``size`` words, exchanged one for one so that they lie evenly; or ``back``."""
    factor = np.uint64(pow(SPREAD, -1, 1 << 64) if back else SPREAD)
    most, half = np.uint64((1 << 16 * size) - 1), np.uint64(8 * size)
    codes = codes * factor & most
    codes ^= codes >> half
    return codes * factor & most


def sequence_counts(texts: DataFrame, size: int, contexts: np.ndarray, tails: np.ndarray,
                    common: Broadcast[CommonWords], least: int, total: int) -> DataFrame:
    """Sequences of ``size`` tokens that occur ``least`` times in all texts together.

    Rows hold the hashes of the sequence, of its context (all but the last
    token) and tail (all but the first), and its count ``n``.  ``contexts`` and
    ``tails`` are bit maps of those that can matter.  Of the sequences whose
    hashed counter reaches ``least``, each stretch of text reports all it has,
    also what it has once, so counts are exact however the texts are spread over
    files.  ``total``, the number of tokens, sets the number of counters and of
    the blocks in which sequences are summed.
    """
    context = texts.sparkSession.sparkContext
    bits = min(COUNTER_BITS, max(BLOCK_BITS, total.bit_length()))
    maps = context.broadcast((contexts, tails))
    counters = context.broadcast(frequent_counters(texts, size, maps, least, bits))
    blocks = max(RANGE_BITS, (total >> 21).bit_length())

    def count(tokens: np.ndarray) -> pa.RecordBatch:
        parts, start, sequences = _places(tokens, size, *maps.value)
        at = sequences >> np.uint64(64 - bits)
        often = (counters.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        start, sequences = start[often], sequences[often]
        numbers, known = common.value.numbers(tokens)
        coded = known[start]
        for k in range(1, size):
            coded &= known[start + k]
        codes, times = _sums(spread(common.value.codes(numbers, start[coded], size), size))
        rows = {k: [_packed(np.diff(codes[i:j], prepend=np.uint64(0))),
                    _packed(times[i:j].astype(np.uint32)), None, None, None]
                for k, i, j in _ranges(codes, blocks, 16 * size)}
        start = start[~coded]
        others, first, times = np.unique(sequences[~coded], return_index=True, return_counts=True)
        at = start[first]
        for k, i, j in _ranges(others, blocks):
            rows.setdefault(k, [None] * 5)[2:] = [
                _packed(parts[at[i:j]]), _packed(parts[at[i:j] + 1]),
                _packed(times[i:j].astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(rows), pa.int32()),
             *(pa.array([r[c] for r in rows.values()], pa.binary()) for c in range(5))],
            ["block", "codes", "times", "contexts", "tails", "other_times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for tokens in _sequences(batch, held):
                yield count(tokens)
        if held:
            yield count(np.concatenate(held))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(context: np.ndarray, tail: np.ndarray, n: np.ndarray, sequence: np.ndarray
                  ) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(n), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[i:i + (1 << 16)].view(np.int64))
                     for c in (context, tail, n, sequence)], ["context", "tail", "n", "sequence"])

        def done(coded: list, others: list) -> Iterator[pa.RecordBatch]:
            if coded:
                codes, n = _sums(*map(np.concatenate, zip(*coded)))
                codes, n = codes[n >= least], n[n >= least]
                sequence, *ends = common.value.hashes(spread(codes, size, back=True), size)
                yield from often(*ends, n, sequence)
            if others:
                contexts, tails, n = map(np.concatenate, zip(*others))
                sequence = joined_hashes(contexts, tails)
                order = np.argsort(sequence)
                found = sequence[order]
                first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                n = np.add.reduceat(n[order], first)
                at = order[first[n >= least]]
                yield from often(contexts[at], tails[at], n[n >= least], sequence[at])

        block, coded, others = None, [], []
        for batch in batches:
            for b, codes, times, contexts, tails, other_times in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if b != block:
                    yield from done(coded, others)
                    block, coded, others = b, [], []
                if codes:
                    coded.append((np.cumsum(_unpacked(codes, np.uint64), dtype=np.uint64),
                                  _unpacked(times, np.uint32).astype(np.int64)))
                if contexts:
                    others.append((_unpacked(contexts, np.uint64), _unpacked(tails, np.uint64),
                                   _unpacked(other_times, np.uint32).astype(np.int64)))
        yield from done(coded, others)

    return (texts.select("text").mapInArrow(
        run, "block int, codes binary, times binary, contexts binary, tails binary, "
             "other_times binary")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(add, "context long, tail long, n long, sequence long"))


def suffix_tree(texts: DataFrame, counted: DataFrame, common: Broadcast[CommonWords],
                total: int, least: int, gain: float) -> DataFrame:
    """Weights of retained contexts and of the sequences that continue them.

    Rows ``(key, n, weight)``, ``n`` being the key's count in the texts.
    ``counted`` has the counts of all their tokens, ``total`` in sum.  A context
    must save ``gain`` nats over the training text to be retained.
    """
    below = counted.where(F.col("n") >= least).select(
        F.col("token").alias("sequence"), "n", F.lit(float(total)).alias("whole"),
        F.log10((F.col("n") - DISCOUNT) / F.lit(float(max(total, 1)))).alias("log"),
        F.lit(True).alias("kept"))
    n, weights = F.col("n"), []
    for depth in range(1, DEPTH + 1):
        known = below.where("kept")
        contexts = bit_map(below.select(F.col("sequence").alias("key")))
        tails = contexts if depth == 1 else bit_map(known.select(F.col("sequence").alias("key")))
        # A context is retained only where the same one without its oldest word is.
        counts = sequence_counts(texts, depth + 1, contexts, tails, common, least, total)
        rows = stored(counts.join(
            known.select(F.col("sequence").alias("tail"), F.col("log").alias("tail_log"),
                         (n / F.col("whole")).alias("wider")), "tail").drop("tail"), "sequences")
        sums = rows.groupBy("context").agg(
            F.sum("n").alias("_n"), F.sum(n - DISCOUNT).alias("_given"),
            F.sum("wider").alias("_wider"), F.sum(n * F.log(n / F.col("wider"))).alias("_saved"))
        whole, rest = F.col("whole"), F.col("whole") - F.col("_n")
        missing = F.greatest(1 - F.col("_wider"), F.lit(1e-9))
        saved = F.col("_saved") - F.col("_n") * F.log(whole) + F.when(
            rest > 0, rest * F.log(rest / whole / missing)).otherwise(0.0)
        states = stored(sums.join(below.select(F.col("sequence").alias("context"),
                                               n.cast("double").alias("whole")), "context")
                        .select("context", "whole", (1 - F.col("_given") / whole).alias("back"),
                                (saved >= gain).alias("kept")), "contexts")
        value = F.log10((n - DISCOUNT) / whole + F.col("back") * F.pow(F.lit(10.0), "tail_log"))
        below = stored(rows.join(states, "context").select(
            "sequence", "n", "whole", F.when(F.col("kept"), value).otherwise(F.col("tail_log"))
            .alias("log"), "kept", (value - F.col("tail_log") - F.log10("back")).alias("weight")),
            "continued")
        weights += [states.where("kept").select(
            F.col("context").bitwiseXOR(F.lit(CONTEXT)).alias("key"),
            F.col("whole").cast("long").alias("n"), F.log10("back").alias("weight")),
            below.where("kept").select(F.col("sequence").alias("key"), "n", "weight")]
    out = weights[0]
    for more in weights[1:]:
        out = out.unionByName(more)
    return out


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of numbers: the first byte of each, then the second, and so on."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(columns.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(columns.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


#: What a packed row holds: keys of the table, wanted keys, or what texts have without them.
TABLE, WANTED, TEXTS = range(3)
VALUES = ["weight", "base", "known"]


#: Wanted keys travel as hashes, or as codes where they are pairs or triples of common words.
KEYS = ["keys", "pairs", "triples"]


def _packed_rows(kind: int, at: list[int], keys: list[tuple], values: list[bytes],
                 owners: list[bytes], ids: pa.Array, held_out: pa.Array | None = None
                 ) -> pa.RecordBatch:
    """Packed rows for the ranges ``at``, all about the same texts."""
    n, m = len(at), len(ids)
    bounds = pa.array(np.arange(n + 1, dtype=np.int32) * m)
    held_out = pa.nulls(m, pa.bool_()) if held_out is None else held_out
    return pa.RecordBatch.from_arrays(
        [pa.array(at, pa.int32()), pa.array([kind] * n, pa.int32()),
         *(pa.array(c, pa.binary()) for c in (*zip(*keys), values, owners)),
         *(pa.ListArray.from_arrays(bounds, pa.concat_arrays([c] * n)) for c in (ids, held_out))],
        ["range", "kind", *KEYS, "values", "owners", "ids", "held_out"])


def _wanted(rare: list[list[tuple[np.ndarray, np.ndarray]]], bits: int, ids: pa.Array
            ) -> Iterator[pa.RecordBatch]:
    """Packed rows of rare keys, once each with their number and the texts that have them.

    ``rare`` has the owners and keys of each of ``KEYS``.  The first ``bits`` bits of
    a key are its range, also where a code follows.
    """
    rows: dict[int, tuple[list, list, list]] = {}
    for kind, found in enumerate(rare):
        owner, keys = map(np.concatenate, zip(*found))
        order = np.argsort(keys)
        owner, keys = owner[order].astype(np.uint32), keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        keys, first = keys[first], np.append(first, len(keys))
        times = np.diff(first).astype(np.uint32)
        for k, a, b in _ranges(keys, bits):
            packed, numbers, owners = rows.setdefault(k, ([None] * len(KEYS), [], []))
            base = np.uint64(k << (64 - bits) if kind else 0)
            packed[kind] = _packed(np.diff(keys[a:b], prepend=base))
            numbers.append(times[a:b])
            owners.append(owner[first[a]:first[b]])
    if rows:
        yield _packed_rows(WANTED, list(rows), [tuple(r[0]) for r in rows.values()],
                           [_packed(np.concatenate(r[1])) for r in rows.values()],
                           [_packed(np.concatenate(r[2])) for r in rows.values()], ids)


def _ranges(keys: np.ndarray, bits: int, width: int = 64) -> Iterator[tuple[int, int, int]]:
    """The ranges that sorted keys of ``width`` bits lie in, of ``2 ** bits``, and from
    where to where."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(width - bits)
    cuts = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
    return ((k, i, j) for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j)


def packed_table(table: DataFrame, bits: int) -> DataFrame:
    """The rows ``(key, weight, base, known)`` packed by range."""
    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.Table.from_batches(held)
        keys = columns.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        values = np.stack([columns.column(c).to_numpy()[order].astype(float) for c in VALUES])
        at = list(_ranges(keys, bits))
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in at], pa.int32()), pa.array([TABLE] * len(at), pa.int32()),
             pa.array([_packed(keys[i:j]) for _, i, j in at], pa.binary()),
             pa.array([_packed(values[:, i:j].ravel()) for _, i, j in at], pa.binary())],
            ["range", "kind", "keys", "values"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > RANGE_KEYS:
                yield pack(held)
                held.clear()
        if held:
            yield pack(held)

    return table.select("key", *VALUES).mapInArrow(
        run, "range int, kind int, keys binary, values binary")


def sums_of_keys(batches: Iterator[pa.RecordBatch], common: CommonWords
                 ) -> Iterator[pa.RecordBatch]:
    """Look up wanted keys, given packed rows in order of range and kind.

    Gives a row for each text, and one more for each range in which keys of
    it were found, without ``n_tokens``.
    """
    at, parts, table, values = None, [], np.zeros(0, np.uint64), np.zeros((3, 0))
    for batch in batches:
        for i, (place, kind) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1)))):
            *keys, numbers, owners = (batch.column(c)[i].as_py() for c in range(2, 7))
            if place != at:
                at, parts, table, values = place, [], np.zeros(0, np.uint64), np.zeros((3, 0))
            if kind == TABLE:
                parts.append((_unpacked(keys[0], np.uint64),
                              _unpacked(numbers, float).reshape(3, -1)))
                continue
            ids, held_out = (batch.column(c)[i].values for c in (7, 8))
            if kind == TEXTS:
                n_tokens, *sums = _unpacked(numbers, float).reshape(4, -1)
                yield pa.RecordBatch.from_arrays(
                    [ids, held_out, pa.array(n_tokens.astype(np.int64)), *map(pa.array, sums)],
                    ["_id", "held_out", "n_tokens", *VALUES])
                continue
            if parts:
                table = np.concatenate([k for k, _ in parts])
                order = np.argsort(table)
                table = table[order]
                values = np.concatenate([v for _, v in parts], axis=1)[:, order]
                parts = []
            wanted = []
            for size, packed in enumerate(keys, 1):
                if packed is not None:
                    found = np.cumsum(_unpacked(packed, np.uint64), dtype=np.uint64)
                    wanted.append(found if size == 1 else common.hashes(found, size)[0])
            where, found = _find(table, np.concatenate(wanted))
            if not found.any():
                continue
            times = _unpacked(numbers, np.uint32)
            owner = _unpacked(owners, np.uint32)[np.repeat(found, times)]
            where = np.repeat(where[found], times[found])
            some = np.flatnonzero(np.bincount(owner, minlength=len(ids)))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(some)), pa.nulls(len(some), pa.bool_()),
                 pa.nulls(len(some), pa.int64()),
                 *(pa.array(np.bincount(owner, v[where], len(ids))[some]) for v in values)],
                ["_id", "held_out", "n_tokens", *VALUES])


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
           least: int = 4, gain: float = 10.0, hot_share: float = 2e-6) -> DataFrame:
    """Score every text by a model of the texts that are not ``held_out``.

    Returns per document: ``id_col``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the suffix tree).  NULL texts count
    as empty: one token, the end.  Ids must be unique.  Without training texts
    every token is unknown.  ``least`` and ``gain`` say which contexts are
    retained; ``hot_share`` only which keys are sent to all tasks, being that
    share of the training tokens.
    """
    texts = docs.select(F.col(id_col).alias("_id"), held_out.alias("held_out"),
                        F.col(text_col).alias("text"))
    training = texts.where(~F.col("held_out"))
    counted = stored(token_counts(training), "counts")
    distinct, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = int(total)
    n = F.col("n")
    words = counted.select(
        F.col("token").alias("key"), "n",
        F.log10((n - DISCOUNT) / F.lit(float(max(total, 1)))).alias("weight"),
        F.log10(n + 0.5).alias("base"), F.lit(1).alias("known"))
    common = docs.sparkSession.sparkContext.broadcast(common_words(counted, total))
    tree = suffix_tree(training, counted, common, total, least, gain)
    table = words.unionByName(tree.select("*", F.lit(0.0).alias("base"), F.lit(0).alias("known")))
    hot = table.where(n >= hot_share * total).toArrow()
    cold = table.where(n < hot_share * total)
    keys = hot.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # Three words of 16 bits have to fit behind the range of a key.
    bits = min(16, max(RANGE_BITS, (cold.count() // RANGE_KEYS).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(
        (keys[order], *(hot.column(c).to_numpy()[order] for c in ("weight", "base", "known")),
         bit_map(cold)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, *values, others = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for i, j in slices(offsets):
                tokens, bounds = token_stream(data[offsets[i]:offsets[j]],
                                              offsets[i:j + 1] - offsets[i])
                row = np.repeat(np.arange(j - i), np.diff(bounds))
                place = np.arange(len(tokens)) - bounds[row]
                sums = [np.zeros(j - i) for _ in values]
                numbers, known = common.value.numbers(tokens)
                rare_keys = [[(row[:0], tokens[:0])] for _ in KEYS]

                def look_up(at: np.ndarray, keys: np.ndarray, size: int = 1) -> np.ndarray:
                    """Add the weights of the keys at these places; which places may have one.

                    ``size`` is that of the sequences that end there, if they may be coded.
                    """
                    where, found = _find(hot, keys)
                    for total, value in zip(sums, values):
                        if found.any():
                            total += np.bincount(row[at[found]], value[where[found]], j - i)
                    rare = ~found
                    rare[rare] = may_have(others, keys[rare])
                    ends, sent = at[rare], keys[rare]
                    if 1 < size <= len(KEYS):
                        coded = known[ends]
                        for k in range(1, size):
                            coded &= known[ends - k]
                        codes = common.value.codes(numbers, ends[coded] - (size - 1), size)
                        rare_keys[size - 1].append((row[ends[coded]], codes | (
                            sent[coded] >> np.uint64(64 - bits) << np.uint64(64 - bits))))
                        ends, sent = ends[~coded], sent[~coded]
                    rare_keys[0].append((row[ends], sent))
                    return at[found | rare]

                look_up(np.arange(len(tokens)), tokens)
                active, parts = np.arange(len(tokens)), tokens
                for depth in range(1, DEPTH + 1):
                    active = active[place[active] >= depth]
                    active = look_up(active, parts[active - depth] ^ np.uint64(CONTEXT))
                    parts = window_hashes(parts, 2)
                    look_up(active, parts[active - depth], depth + 1)
                ids = batch.column(0)[i:j]
                totals = _packed(np.concatenate([np.diff(bounds), *sums]).astype(float))
                yield _packed_rows(TEXTS, [(j - i) % (1 << bits)], [(None,) * len(KEYS)], [totals],
                                   [b""], ids, batch.column(1)[i:j])
                yield from _wanted(rare_keys, bits, ids)

    kind = texts.schema["_id"].dataType.simpleString()
    packed = texts.mapInArrow(run, "range int, kind int, keys binary, pairs binary, "
                                   "triples binary, values binary, owners binary, "
                                   f"ids array<{kind}>, held_out array<boolean>")
    rows = stored(
        packed.unionByName(packed_table(cold, bits), allowMissingColumns=True)
        .repartition("range").sortWithinPartitions("range", "kind")
        .mapInArrow(lambda rows: sums_of_keys(rows, common.value),
                    f"_id {kind}, held_out boolean, n_tokens long, weight double, base double, "
                    "known double"), "scores")
    looked_up = rows.where(F.col("n_tokens").isNull()).groupBy("_id").agg(
        *[F.sum(c).alias(f"_more_{c}") for c in VALUES])
    rows = rows.where(F.col("n_tokens").isNotNull())

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"_more_{name}", F.lit(0.0))

    found = both("known").cast("long")
    unknown = float(np.log10(DISCOUNT * distinct / total)) if total else 0.0
    whole = float(np.log10(total + 0.5 * (distinct + 1)))
    missing = F.col("n_tokens") - found
    return rows.join(looked_up, "_id", "left").select(
        F.col("_id").alias(id_col), "held_out", "n_tokens", found.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("base") + missing * F.lit(float(np.log10(0.5)))
         - F.col("n_tokens") * F.lit(whole)).alias("base_score"),
        (both("weight") + missing * F.lit(unknown)).alias("score"))
