"""Quality rules: plain limits, then robust outliers within language and source.

Each document becomes a short vector of statistics on comparable scales:
log word count, mean word length, share of symbols, repeated lines and
repeated three-word windows.  For every (language, source) group the centre
and covariance are estimated by the minimum covariance determinant: start
from medians, then repeatedly keep the ``core`` share of documents nearest by
Mahalanobis distance and take their mean and covariance.  Junk cannot pull an
estimate that only the densest part of the group determines.  Documents far
from their group's centre are rejected.

The estimates come from all documents.  Each step is an aggregation of sums
per group, so a group that holds a third of the corpus is summed in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import stored
from reelcount.llm.words import hash_spans, slices, text_bytes, window_hashes, word_spans

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
DIMENSIONS = 5


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = window_hashes(words, size)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    again = np.unique(again)
    found = again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows
    covered = np.zeros(len(words), dtype=bool)
    for k in range(size):
        covered[k: k + len(windows)] |= found
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` added (NULL text: zeros)."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            data, offsets = text_bytes(batch.column(last))
            for i, j in slices(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                starts, ends = word_spans(part, at)
                words, bounds = hash_spans(part, starts, ends), np.searchsorted(starts, at)
                solid = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                chars = np.concatenate([[0], np.cumsum(solid[ends] - solid[starts])])
                symbols = np.searchsorted(np.flatnonzero(_SYMBOL[part]), at)
                pairs = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                found = [np.diff(bounds), np.diff(chars[bounds]), np.diff(symbols),
                         [repeated_lines(part[x:y].tobytes()) for x, y in zip(at[:-1], at[1:])],
                         [repeated_words(words[x:y]) for x, y in pairs]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[i:j] for c in range(last)]
                    + [pa.array(np.asarray(x, np.int64)) for x in found],
                    [*batch.schema.names[:last], *names])

    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"{n} long" for n in names])
    return docs.select(*[f"`{f.name}`" for f in kept], text_col).mapInArrow(run, schema)


def _chi_square(p_normal: float, k: int = DIMENSIONS) -> float:
    """Quantile of the chi-square distribution, by the cube-root approximation.

    ``p_normal`` is the standard normal quantile of the wanted probability.
    """
    return k * (1 - 2 / (9 * k) + p_normal * (2 / (9 * k)) ** 0.5) ** 3


def _vector() -> list:
    n = F.greatest("n_words", F.lit(1))
    return [F.log(n), F.log(F.greatest("word_chars", F.lit(1)) / n),
            F.sqrt(F.col("n_symbols") / n), F.sqrt(F.col("n_dup_lines") / n),
            F.sqrt(F.col("n_repeat_words") / n)]


#: Least standard deviation of each statistic: groups whose core documents are
#: all alike (no symbol at all, say) would otherwise reject the slightest change.
FLOOR = (0.5, 0.05, 0.08, 0.05, 0.12)


def _with_inverse(moments: DataFrame) -> DataFrame:
    """Per group, the mean and the inverse covariance from its sums."""
    k = DIMENSIONS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column(1).to_numpy(zero_copy_only=False)[:, None]
            sums = np.array(batch.column(2).to_pylist(), float).reshape(-1, k)
            products = np.array(batch.column(3).to_pylist(), float).reshape(-1, k, k)
            mean = sums / n
            cov = products / n[:, :, None] - mean[:, :, None] * mean[:, None, :]
            inverse = np.linalg.inv(cov + np.diag(np.square(FLOOR)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(mean.tolist(), pa.list_(pa.float64())),
                 pa.array(inverse.reshape(-1, k * k).tolist(), pa.list_(pa.float64()))],
                ["_group", "_mean", "_inverse"])

    return moments.mapInArrow(run, "_group long, _mean array<double>, _inverse array<double>")


def _distances(vectors: DataFrame, model: DataFrame) -> DataFrame:
    k = DIMENSIONS
    off = [F.col(f"_x{i}") - F.col("_mean")[i] for i in range(k)]
    total = sum((off[i] * off[j] * F.col("_inverse")[i * k + j]
                 for i in range(k) for j in range(k)), F.lit(0.0))
    return vectors.join(model, "_group").withColumn("_far", total)


def _moments(rows: DataFrame) -> DataFrame:
    k = DIMENSIONS
    x = [F.col(f"_x{i}") for i in range(k)]
    sums = [F.sum(x[i]).alias(f"_s{i}") for i in range(k)]
    products = [F.sum(x[i] * x[j]).alias(f"_p{i}{j}") for i in range(k) for j in range(i, k)]
    out = rows.groupBy("_group").agg(F.count(F.lit(1)).cast("double").alias("_n"), *sums, *products)
    return out.select("_group", "_n", F.array(*[f"_s{i}" for i in range(k)]).alias("_s"),
                      F.array(*[f"_p{min(i, j)}{max(i, j)}" for i in range(k) for j in range(k)])
                      .alias("_p"))


def robust_outliers(stats: DataFrame, fit_on, groups: tuple[str, ...] = ("lang", "source"),
                    core: float = 0.75, steps: int = 4, cut: float = 5.0,
                    least_rows: int = 50) -> DataFrame:
    """Add ``outlier`` to rows with document statistics.

    ``fit_on`` is a condition on the rows that enter the estimates.  ``cut``
    is how far out a document must lie, as a standard normal quantile.
    Groups (NULL is a value of its own) with fewer than ``least_rows`` rows to
    fit are estimated together with the others of their first group column;
    without any fitted rows there, nothing is an outlier.
    """
    own = F.xxhash64(*[F.coalesce(F.col(g).cast("string"), F.lit("\0")) for g in groups])
    wide = F.xxhash64(F.coalesce(F.col(groups[0]).cast("string"), F.lit("\0")), F.lit("all"))
    base = stats.select("*", own.alias("_own"), wide.alias("_wide"), fit_on.alias("_fits"),
                        *[x.alias(f"_x{i}") for i, x in enumerate(_vector())])
    large = (base.where("_fits").groupBy("_own").agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") >= least_rows).select("_own", F.lit(True).alias("_large")))
    vectors = stored(base.join(large, "_own", "left")
                     .withColumn("_group", F.when(F.col("_large"), F.col("_own"))
                                 .otherwise(F.col("_wide"))).drop("_own", "_wide", "_large"),
                     "vectors")
    fitted = vectors.where("_fits")

    half = F.lit(0.5)
    middle = fitted.groupBy("_group").agg(*[F.percentile_approx(f"_x{i}", half).alias(f"_m{i}")
                                            for i in range(DIMENSIONS)])
    spread = sum(((F.col(f"_x{i}") - F.col(f"_m{i}")) ** 2 / F.lit(FLOOR[i] ** 2)
                  for i in range(DIMENSIONS)), F.lit(0.0))
    near = fitted.join(middle, "_group").withColumn("_far", spread)
    for _ in range(steps):
        limit = near.groupBy("_group").agg(
            F.percentile_approx("_far", F.lit(core), F.lit(1000)).alias("_limit"))
        kept = near.join(limit, "_group").where(F.col("_far") <= F.col("_limit"))
        model = stored(_with_inverse(_moments(kept)), "estimates")
        near = _distances(fitted, model)
    # The core has a smaller covariance than the whole: scale by where its edge should lie.
    edge = near.groupBy("_group").agg(
        F.percentile_approx("_far", F.lit(core), F.lit(1000)).alias("_edge"))
    scaled = model.join(edge, "_group").withColumn(
        "_allowed", F.greatest(F.col("_edge") / F.lit(_chi_square(0.6745)), F.lit(1.0))
        * F.lit(_chi_square(cut)))
    model = stored(scaled.select("_group", "_mean", "_inverse", "_allowed"), "estimates")
    k = DIMENSIONS
    off = [F.col(f"_x{i}") - F.col("_mean")[i] for i in range(k)]
    total = sum((off[i] * off[j] * F.col("_inverse")[i * k + j]
                 for i in range(k) for j in range(k)), F.lit(0.0))
    judged = vectors.join(model, "_group", "left")
    return judged.select(*stats.columns, total.alias("distance"),
                         F.coalesce(total > F.col("_allowed"), F.lit(False)).alias("outlier"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source",
                     cut: float = 5.0) -> DataFrame:
    """One row per document: its statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts more than half of
    whose words lie in repeated three-word windows; the remaining documents
    are judged by ``robust_outliers``.  NULL and empty texts have no words
    and fail.  Repeated rows are judged alike.
    """
    picked = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"),
                         F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = robust_outliers(document_statistics(picked), ~failed, cut=cut)
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols",
                         "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~F.col("outlier")).alias("kept"), "distance")
