"""Exact set-overlap joins with prefix filtering.

Given memberships ``(set_id, token)``, find the pairs of sets that share at
least ``min_overlap`` tokens and whose Jaccard similarity is at least
``min_jaccard``.  Joining memberships to themselves on the token would emit
every pair of sets within each token, so a token held by many sets (a
popular film, a busy customer) would produce a quadratic burst in one task.

Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007) avoids that:
order all tokens globally from rarest to most common, and keep from each set
only its first ``|x| - need(x) + 1`` tokens, where ``need(x)`` is the least
overlap a qualifying partner could have.  Two sets that overlap in at least
``need`` tokens must share a token within both prefixes, so candidate pairs
come from prefix tokens only, and the common tokens sit at the end of the
order, outside most prefixes.  Candidates are then verified exactly.

When the most widely held token is held by at most ``max_group`` sets (one
small aggregate, measured first), pairs are counted straight from the
token join instead: each token then yields at most ``max_group²`` pairs,
a bound proven on the data, and the direct count is cheaper than prefix
verification.  The same aggregate tells how many pairs there are, and the
work is dealt to as many tasks as they need: the memberships alone say
little about it, since a few megabytes of them can make gigabytes of pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs that one task counts, in about 100 MB, and that one lists, which holds only the rows it sends.
COUNTED_PER_TASK = 500_000
LISTED_PER_TASK = 2_000_000


def overlap_pairs(memberships: DataFrame, set_col: str, token_col: str,
                  min_overlap: int = 1, min_jaccard: float = 0.0,
                  a: str = "a", b: str = "b", max_group: int = 1000) -> DataFrame:
    """Pairs of sets (``a < b``) with ``common >= min_overlap`` and
    ``jaccard >= min_jaccard``.  Rows: a, b, common, jaccard."""
    m = memberships.select(F.col(set_col).alias("s"), F.col(token_col).alias("tok")).distinct()
    freq = m.groupBy("tok").agg(F.count(F.lit(1)).alias("_f"))
    sizes = m.groupBy("s").agg(F.count(F.lit(1)).alias("_n"))
    widest, listed = freq.agg(F.max("_f"), F.sum(F.col("_f") * ((F.col("_f") - 1) / 2))).first()
    if (widest or 0) <= max_group:
        return _direct_pairs(m, sizes, min_overlap, min_jaccard, a, b, listed or 0)
    ordered = m.join(freq, "tok").join(sizes, "s")
    need = F.greatest(F.lit(max(min_overlap, 1)),
                      F.ceil(F.lit(float(min_jaccard)) * F.col("_n") - F.lit(1e-9)).cast("bigint"))
    pos = F.row_number().over(Window.partitionBy("s").orderBy("_f", "tok"))
    prefix = (ordered.withColumn("_pos", pos)
              .where(F.col("_pos") <= F.col("_n") - need + 1)
              .select("s", "tok"))
    candidates = (prefix.alias("x").join(prefix.alias("y"), "tok")
                  .where(F.col("x.s") < F.col("y.s"))
                  .select(F.col("x.s").alias("_a"), F.col("y.s").alias("_b"))
                  .distinct())
    size_a = sizes.select(F.col("s").alias("_a"), F.col("_n").alias("_na"))
    size_b = sizes.select(F.col("s").alias("_b"), F.col("_n").alias("_nb"))
    t = float(min_jaccard)
    # Length filter: Jaccard >= t needs t|b| <= |a| and t|a| <= |b|.
    sized = (candidates.join(size_a, "_a").join(size_b, "_b")
             .where((F.least("_na", "_nb") >= min_overlap)
                    & (F.col("_na") >= F.lit(t) * F.col("_nb") - F.lit(1e-9))
                    & (F.col("_nb") >= F.lit(t) * F.col("_na") - F.lit(1e-9))))
    # Verify by walking the tokens of the smaller set of each pair and
    # probing the larger one, so a large set is never expanded per partner.
    small_first = sized.select(
        "_a", "_b", "_na", "_nb",
        F.when(F.col("_na") <= F.col("_nb"), F.col("_a")).otherwise(F.col("_b")).alias("_s"),
        F.when(F.col("_na") <= F.col("_nb"), F.col("_b")).otherwise(F.col("_a")).alias("_l"))
    expanded = small_first.join(m.withColumnRenamed("s", "_s"), "_s")
    common = (expanded.join(m.withColumnRenamed("s", "_l"), ["_l", "tok"], "left_semi")
              .groupBy("_a", "_b", "_na", "_nb").agg(F.count(F.lit(1)).alias("common")))
    scored = common.withColumn(
        "jaccard", F.col("common") / (F.col("_na") + F.col("_nb") - F.col("common")))
    return (scored.where((F.col("common") >= min_overlap)
                         & (F.col("jaccard") >= F.lit(float(min_jaccard))))
            .select(F.col("_a").alias(a), F.col("_b").alias(b), "common", "jaccard"))


def _direct_pairs(m: DataFrame, sizes: DataFrame, min_overlap: int, min_jaccard: float,
                  a: str, b: str, listed: float) -> DataFrame:
    """Pair counts from the token join, which lists at most ``listed`` rows; every
    token's sets were measured small."""
    wanted = F.col("x.s") < F.col("y.s")
    if min_jaccard > 0:
        # A pair is at most as similar as its sizes, so most unequal pairs are never listed.
        m = m.join(sizes, "s")
        n_a, n_b = F.col("x._n"), F.col("y._n")
        wanted &= ((F.least(n_a, n_b) >= min_overlap)
                   & (F.least(n_a, n_b) / F.greatest(n_a, n_b) >= F.lit(float(min_jaccard))))
    # Numbers of tasks are given, or adaptive execution would merge them by their bytes.
    by_token = m.repartition(math.ceil(listed / LISTED_PER_TASK) or 1, "tok")
    common = (by_token.alias("x").join(by_token.alias("y"), "tok")
              .where(wanted)
              .select(F.col("x.s").alias("_a"), F.col("y.s").alias("_b"))
              .repartition(math.ceil(listed / COUNTED_PER_TASK) or 1, "_a", "_b")
              .groupBy("_a", "_b")
              .agg(F.count(F.lit(1)).alias("common"))
              .where(F.col("common") >= max(min_overlap, 1)))
    size_a = sizes.select(F.col("s").alias("_a"), F.col("_n").alias("_na"))
    size_b = sizes.select(F.col("s").alias("_b"), F.col("_n").alias("_nb"))
    scored = (common.join(size_a, "_a").join(size_b, "_b")
              .withColumn("jaccard", F.col("common") /
                          (F.col("_na") + F.col("_nb") - F.col("common"))))
    return (scored.where(F.col("jaccard") >= F.lit(float(min_jaccard)))
            .select(F.col("_a").alias(a), F.col("_b").alias(b), "common", "jaccard"))
