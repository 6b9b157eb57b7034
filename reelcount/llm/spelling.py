"""Spelling variants: words one edit apart, grouped under their most frequent form.

Every word is described by how many letters it has of each letter group.  One
inserted or deleted letter changes one of these counts by one; a replaced
letter lowers one count and raises another, or changes none.  Words are
arranged in a trie by successive counts, and a depth-first search looks up all
words with a budget of one deficit and one surplus.  A pair whose counts differ
is found from the word that has more in the first group that differs, hence
once.  In the leaves only words whose first or second halves are equal can be
one edit apart; these are verified letter by letter.

The trie is spread over the cluster by its upper levels.  A word is sent to its
own subtree and to those within its budget; how many levels are cut off follows
from the size of the largest subtree, so that each fits in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import stored
from reelcount.llm.words import hash_spans, mix, text_bytes

#: Letters that are counted together; all other letters form one more group.
LETTER_GROUPS = ("e", "t", "a", "n", "i", "o", "r", "h", "s", "l", "d", "u", "cmp", "gbf",
                 "vwyjkqxz")
LEVELS = len(LETTER_GROUPS) + 1
_GROUP_OF = np.full(256, LEVELS - 1, np.int64)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _level
#: A subtree's number is the sum of its counts times these factors, modulo 2**64.
_FACTORS = mix(np.arange(1, LEVELS + 1, dtype=np.uint64)) | np.uint64(1)
_LONG = 64


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Letters of each group in every word (one byte a letter)."""
    n = len(offsets) - 1
    word = np.repeat(np.arange(n), np.diff(offsets))
    return np.bincount(word * LEVELS + _GROUP_OF[data], minlength=n * LEVELS).reshape(n, LEVELS)


class Trie:
    """Distinct rows of counts below numbered subtrees, level by level."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        order = np.lexsort([*counts.T[::-1], cells])
        self.wide = int(counts.max(initial=0)) + 3
        self.cells, node = np.unique(cells[order], return_inverse=True)
        self.children = []
        for level in range(counts.shape[1]):
            keys, node = np.unique(node * self.wide + counts[order, level] + 1,
                                   return_inverse=True)
            self.children.append(keys)
        self.leaf = np.empty(len(cells), np.int64)
        self.leaf[order] = node

    def _step(self, level: int, node: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The child of each node with this count, -1 if there is none."""
        wanted = node * self.wide + count + 1
        at = np.searchsorted(self.children[level], wanted)
        found = self.children[level][np.minimum(at, len(self.children[level]) - 1)] == wanted
        return np.where(found & (count + 1 < self.wide), at, -1)

    def search(self, cells: np.ndarray, spent: np.ndarray, counts: np.ndarray,
               most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Leaves within budget: arrays (query, leaf, spent).

        ``spent`` is 0 for nothing, 1 for a deficit, 2 for a deficit and then a
        surplus.  The search goes down in blocks of at most ``most`` queries,
        deepest first, which bounds its memory.
        """
        if not len(self.cells) or not len(cells):
            return
        at = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        query = np.flatnonzero(self.cells[at] == cells)
        stack = [(0, query, at[query], spent[query])]
        while stack:
            level, query, node, used = stack.pop()
            if len(query) > most:
                half = len(query) // 2
                stack += [(level, query[:half], node[:half], used[:half]),
                          (level, query[half:], node[half:], used[half:])]
            elif level == len(self.children):
                yield query, node, used
            elif len(query):
                own = counts[query, level]
                fewer, more = np.flatnonzero((used == 0) & (own > 0)), np.flatnonzero(used == 1)
                child = np.concatenate([self._step(level, node, own),
                                        self._step(level, node[fewer], own[fewer] - 1),
                                        self._step(level, node[more], own[more] + 1)])
                query = np.concatenate([query, query[fewer], query[more]])
                used = np.concatenate([used, used[fewer] + 1, used[more] + 1])
                there = child >= 0
                stack.append((level + 1, query[there], child[there], used[there]))


def _halves(data: np.ndarray, offsets: np.ndarray, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and last letters of every word that an edit can leave alone.

    ``fewer`` is 1 when the other word is one letter shorter.
    """
    start, end = offsets[:-1], offsets[1:]
    shorter = end - start - fewer
    first = np.maximum(shorter // 2, 0)
    return (hash_spans(data, start, start + first),
            hash_spans(data, end - np.maximum(shorter - first, 0), end))


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether ``b`` is ``a`` with one letter replaced or deleted."""
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and a[k + 1:] == b[k + (len(a) == len(b)):]


class _Words:
    """Words as one byte a letter, ready to be compared in pairs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.size = data, offsets, np.diff(offsets)
        width = int(min(self.size.max(initial=0), _LONG)) + 1
        at = np.minimum(offsets[:-1, None] + np.arange(width), max(len(data) - 1, 0))
        self.letters = np.where(np.arange(width) < self.size[:, None], data[at], 0)

    def word(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are one edit apart; ``a`` is never the shorter word."""
        x, y = self.letters[a], self.letters[b]
        differ = x != y
        same_size = self.size[a] == self.size[b]
        out = same_size & (differ.sum(1) == 1)
        first = differ.argmax(1)
        after = (x[:, 1:] != y[:, :-1]) & (np.arange(x.shape[1] - 1) >= first[:, None])
        out |= ~same_size & ~after.any(1)
        for i in np.flatnonzero(self.size[a] > _LONG):
            out[i] = _one_edit(self.word(a[i]), self.word(b[i]))
        return out


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index in ``wanted``, index in the sorted ``keys``) of equal values."""
    low, high = (np.searchsorted(keys, wanted, side=s) for s in ("left", "right"))
    many = high - low
    row = np.repeat(np.arange(len(wanted)), many)
    return row, np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + low[row]


def near_pairs(cells: np.ndarray, spent: np.ndarray, data: np.ndarray, offsets: np.ndarray,
               cut: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows one edit apart, where i is sent to the subtree of j.

    ``spent`` is -1 for the words of a subtree and the budget used so far for
    those sent to it; ``cut`` levels lie above the subtrees.
    """
    counts = letter_counts(data, offsets)
    words = _Words(data, offsets)
    own, sent = np.flatnonzero(spent < 0), np.flatnonzero(spent >= 0)
    trie = Trie(cells[own], counts[own, cut:])
    # Words with equal counts take the same way through the trie.
    ways = np.column_stack([cells[sent].view(np.int64), spent[sent], counts[sent, cut:]])
    _, one, way = np.unique(np.ascontiguousarray(ways).view(f"V{ways.itemsize * ways.shape[1]}").ravel(),
                            return_index=True, return_inverse=True)
    by_way = np.argsort(way, kind="stable")
    leaf = mix(trie.leaf.astype(np.uint64) + np.uint64(1))
    ends = [_halves(data, offsets, k) for k in (0, 1)]
    sides = []
    for side in (0, 1):
        key = leaf ^ ends[0][side][own]
        order = np.argsort(key)
        sides.append((key[order], own[order]))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for query, node, used in trie.search(cells[sent][one], spent[sent][one], counts[sent[one], cut:]):
        row, place = _matches(way[by_way], query)
        i, node, used = sent[by_way[place]], node[row], used[row]
        hashed = mix(node.astype(np.uint64) + np.uint64(1))
        for side, (keys, targets) in enumerate(sides):
            wanted = hashed ^ np.where(used == 1, ends[1][side][i], ends[0][side][i])
            row, place = _matches(keys, wanted)
            a, b = i[row], targets[place]
            # Halves that agree on both sides would give the pair twice.
            fits = words.size[a] - words.size[b] == (used[row] == 1)
            if side:
                other = ends[1][0][a], ends[0][0][a]
                fits &= np.where(used[row] == 1, *other) != ends[0][0][b]
            a, b, used_row = a[fits], b[fits], used[row][fits]
            good = words.near(a, b)
            a, b, used_row = a[good], b[good], used_row[good]
            # Equal counts: both words find each other, one of the two is enough.
            once = used_row > 0
            for k in np.flatnonzero(used_row == 0):
                once[k] = words.word(a[k]) < words.word(b[k])
            left.append(a[once])
            right.append(b[once])
    return np.concatenate(left), np.concatenate(right)


def _sent(words: DataFrame, cut: int) -> DataFrame:
    """Every word in its own subtree, and sent to all subtrees within its budget."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            counts = letter_counts(data, offsets)[:, :cut]
            home = (counts.astype(np.uint64) * _FACTORS[:cut]).sum(1, dtype=np.uint64)
            every = np.arange(len(home))
            rows, cells, spent = [every, every], [home, home], [-1, 0]
            for i in range(cut):
                has = np.flatnonzero(counts[:, i])
                rows.append(has)
                cells.append(home[has] - _FACTORS[i])
                spent.append(1)
                for j in range(i + 1, cut):
                    rows.append(has)
                    cells.append(home[has] - _FACTORS[i] + _FACTORS[j])
                    spent.append(2)
            used = np.repeat(np.array(spent, np.int32), [len(r) for r in rows])
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cells).view(np.int64)), pa.array(used),
                 batch.column(0).take(rows), batch.column(1).take(rows)],
                ["cell", "spent", "letters", "n"])

    return words.select("letters", "n").mapInArrow(run, "cell long, spent int, letters binary, n long")


def _upper_levels(words: DataFrame, most: int) -> int:
    """How many levels to cut off so that no subtree has more than ``most`` words, if possible."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            sums = np.cumsum(letter_counts(data, offsets).astype(np.uint64) * _FACTORS, axis=1,
                             dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(sums[:, k]) for k in range(LEVELS)],
                                             [f"c{k}" for k in range(LEVELS)])

    names = [f"c{k}" for k in range(LEVELS)]
    cells = stored(words.select("letters").mapInArrow(run, ", ".join(f"{c} long" for c in names)),
                   "subtrees")
    for k in range(1, LEVELS):
        largest = cells.groupBy(names[k]).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            return k + 1
    return LEVELS


def near_words(words: DataFrame, most: int = 40_000) -> DataFrame:
    """Words one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` (letters up to U+00FF, lower case) and ``n``.
    Returns ``(word, near, near_n)``, every pair in both directions.  Subtrees
    are cut to at most ``most`` words; those that share all letter counts stay
    together however many they are.
    """
    coded = stored(words.select(F.encode("word", "ISO-8859-1").alias("letters"), "n"), "letters")
    cut = _upper_levels(coded, most)
    sent = stored(_sent(coded, cut), "sent")
    groups = max(1, sent.count() // (4 * most))

    def run(table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["letters"])
        cells = table["cell"].to_numpy().view(np.uint64)
        i, j = near_pairs(cells, table["spent"].to_numpy(), data, offsets, cut)
        a, b = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
        return pa.Table.from_arrays([table["letters"].take(a), table["letters"].take(b),
                                     table["n"].take(b)], ["word", "near", "near_n"])

    found = (sent.groupBy(F.pmod(F.xxhash64("cell"), F.lit(groups)).alias("_group"))
             .applyInArrow(run, "word binary, near binary, near_n long"))
    return found.select(F.decode("word", "ISO-8859-1").alias("word"),
                        F.decode("near", "ISO-8859-1").alias("near"), "near_n")


def folded(run: Column) -> Column:
    """The run with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(run.rlike("[A-Z]"), F.translate(run, upper, upper.lower())).otherwise(run)


def letter_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every run of Latin letters of every text: ``(id, run)``, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return (docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
            .select("id", folded(F.col("run")).alias("run")))


def word_counts(runs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Distinct runs of at least ``shortest`` letters found at least ``least`` times."""
    return (runs.where(F.length("run") >= shortest).groupBy(F.col("run").alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def _roots(forms: DataFrame) -> DataFrame:
    """Rows ``(word, root)``: where following the forms ends.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so no way is longer than the logarithm of the largest count.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = stored(ways.join(ahead, "root", "left")
                        .select("word", F.coalesce("_next", "root").alias("root"),
                                F.col("_next").isNotNull().alias("_moved")), "roots")
        ways = longer.select("word", "root")
        if longer.where("_moved").isEmpty():
            return ways


def spelling_variants(counts: DataFrame, least_ratio: int = 2) -> DataFrame:
    """Each word's more frequent near word, and the word at the end of that chain.

    ``counts`` has distinct ``word`` and ``n``.  Returns ``word``, ``form`` (the
    near word of largest n, ties by code point, if it has ``least_ratio`` times
    the word's n; else NULL), ``root`` (the last form, or the word itself),
    ``n``, ``n_near`` and ``form_n``.  An empty table gives no rows.
    """
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    taken = -F.col("_best.less") >= F.lit(least_ratio) * F.col("n")
    rows = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("_best.near")).alias("form"),
        F.when(taken, -F.col("_best.less")).alias("form_n")), "forms")
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
