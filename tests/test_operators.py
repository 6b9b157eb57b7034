"""Building blocks against brute-force versions on small frames built here.

The rows are made up for the tests; they include ties, NULLs, repeated rows
and one key holding most rows, spread over several partitions and buckets.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reelcount.functions.time import elapsed_hours
from reelcount.operators import similarity
from reelcount.operators.current import current_rows
from reelcount.operators.joins import join_fanout_sum
from reelcount.operators.quantiles import exact_median
from reelcount.operators.ranking import (rank_all, rank_global, rank_per_group,
                                         sort_multi_key, sort_single_key, top_k)
from reelcount.operators.sequence import running_max, with_previous
from reelcount.operators.similarity import overlap_pairs
from reelcount.plans import blocks
from reelcount.sources.tables import SchemaMismatch, Tables, conform_schema

UTC = dt.timezone.utc


def test_rank_all_matches_competition_rank(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rnk for r in rank_all(df, "v", parts=5).collect()}
    s = pd.Series(values, dtype="float")
    want = s.rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert got == {i: int(want[i]) for i in range(len(values))}
    got_asc = {r.id: r.rnk for r in rank_all(df, "v", ascending=True, parts=3).collect()}
    want_asc = s.rank(method="min", ascending=True, na_option="bottom").astype(int)
    assert got_asc == {i: int(want_asc[i]) for i in range(len(values))}


def test_rank_global_and_per_group_keep_ties(spark):
    df = spark.createDataFrame([(1, "a", 3), (2, "a", 2), (3, "a", 2), (4, "a", 2), (5, "a", 1),
                                (6, "b", 7), (7, "b", 7)], "id long, g string, n long")
    assert sorted(r.id for r in rank_global(df.where("g = 'a'"), "n", 3).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in rank_per_group(df, "g", "n", 1).collect()) == [1, 6, 7]
    assert [r.id for r in top_k(df, "n", 2, ["id"]).collect()] == [6, 7]


def _times(n, rng, hot=7):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        key = hot if rng.random() < 0.5 else rng.randrange(5)
        when = base + dt.timedelta(seconds=rng.randrange(0, 3000))
        rows.append((i, key, when))
    return rows


def test_with_previous_equals_lag(spark):
    rng = random.Random(5)
    rows = _times(300, rng)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp")
    got = {r.id: r.prev_id for r in with_previous(df, "k", "ts", "id", ["id"], bucket_seconds=60)
           .collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts"]).sort_values(["k", "ts", "id"])
    pdf["prev"] = pdf.groupby("k")["id"].shift(1)
    want = {int(r.id): (None if pd.isna(r.prev) else int(r.prev)) for r in pdf.itertuples()}
    assert got == want


def test_running_max_equals_cumulative_max(spark):
    rng = random.Random(8)
    rows = [(i, k, ts, rng.choice([None, rng.randrange(100)])) for i, k, ts in _times(300, rng)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, v long")
    got = {r.id: r.m for r in running_max(df, "k", "ts", "id", "v", "m", bucket_seconds=45)
           .collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts", "v"]).sort_values(["k", "ts", "id"])
    pdf["m"] = pdf.groupby("k")["v"].cummax()
    pdf["m"] = pdf.groupby("k")["m"].ffill()
    want = {int(r.id): (None if pd.isna(r.m) else int(r.m)) for r in pdf.itertuples()}
    assert got == want


def test_exact_median_matches_numpy(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([None, rng.randrange(-500, 5000)]))
            for _ in range(700)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v", bin_width=37).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    for k, grp in pdf.groupby("k"):
        assert got[k] == (len(grp), float(np.median(grp.v)))


@pytest.mark.parametrize("max_group", [0, 1000])
def test_overlap_pairs_equals_all_pairs(spark, max_group):
    rng = random.Random(13)
    rows = [(rng.randrange(30), rng.choice(range(40))) for _ in range(500)]
    df = spark.createDataFrame(rows + rows[:20], "s long, tok long")
    got = {(r.a, r.b): (r.common, round(r.jaccard, 9))
           for r in overlap_pairs(df, "s", "tok", 2, 0.15, max_group=max_group).collect()}
    sets = {}
    for s, tok in rows:
        sets.setdefault(s, set()).add(tok)
    want = {}
    for a in sets:
        for b in sets:
            if a < b:
                c = len(sets[a] & sets[b])
                j = c / len(sets[a] | sets[b])
                if c >= 2 and j >= 0.15:
                    want[(a, b)] = (c, round(j, 9))
    assert got == want


@pytest.mark.parametrize("max_group", [0, 1000])
def test_overlap_pairs_at_the_bounds_and_with_nulls(spark, max_group):
    """A set of 2 within one of 20 is just similar enough, within one of 21 it is not."""
    rows = [(1, t) for t in range(2)] + [(2, t) for t in range(20)] + [(3, t) for t in range(21)]
    rows += [(None, 0), (None, 1), (4, 30)]
    df = spark.createDataFrame(rows, "s long, tok long")
    got = {(r.a, r.b): r.common
           for r in overlap_pairs(df, "s", "tok", 2, 0.1, max_group=max_group).collect()}
    assert got == {(1, 2): 2, (2, 3): 20}
    empty = overlap_pairs(df.where("s > 9"), "s", "tok", 2, 0.1, max_group=max_group)
    assert empty.count() == 0


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COUNTED_PER_TASK", 50)
    monkeypatch.setattr(similarity, "LISTED_PER_TASK", 100)
    rows = [(s, tok) for s in range(20) for tok in range(10)]  # 190 pairs for each of 10 tokens
    pairs = overlap_pairs(spark.createDataFrame(rows, "s long, tok long"), "s", "tok", 2, 0.1)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*), (\d+)\), REPARTITION_BY_NUM", plan)
    assert {(re.sub(r"#\d+L?", "", keys), n) for keys, n in dealt} == {("tok", "19"), ("_a, _b", "38")}
    assert pairs.count() == 190


def test_fanout_sum_equals_literal_join(spark):
    facts = spark.createDataFrame([(1, Decimal("5.00")), (1, Decimal("3.00")), (2, Decimal("2.00")),
                                   (2, None), (3, Decimal("4.00"))], "k long, amount decimal(5,2)")
    members = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 20), (2, 20), (2, 20)],
                                    "k long, g long")
    got = {r.g: float(r.total) for r in
           join_fanout_sum(facts, members, "k", "g", "amount").collect()}
    literal = facts.join(members, "k").groupBy("g").agg(F.sum("amount").alias("t"))
    assert got == {r.g: float(r.t) for r in literal.collect()} == {10: 16.0, 20: 14.0}


def test_current_rows_picks_latest_version(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, t0, None), (1, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=1)),
            (1, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=1)), (2, t0, None)]
    df = spark.createDataFrame(rows, "rental_id long, last_update timestamp, return_date timestamp")
    got = {r.rental_id: r.return_date for r in current_rows(df).collect()}
    assert got[1] == (t0 + dt.timedelta(days=1)).replace(tzinfo=None)
    assert got[2] is None


def test_film_head_keeps_ids_beyond_32_bits(spark):
    film = spark.createDataFrame([(5_000_000_001, "A", 3_000_000_000)],
                                 "film_id long, title string, original_language_id long")
    rows = blocks.conform_film_head(Tables(lambda name: film, ("film",))).collect()
    assert [tuple(r) for r in rows] == [(5_000_000_001, "A", 3_000_000_000)]


def test_conform_schema_matches_by_name_and_refuses(spark):
    schema = T.StructType([T.StructField("a", T.LongType(), False),
                           T.StructField("b", T.StringType(), True),
                           T.StructField("c", T.IntegerType(), True)])
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    out = conform_schema(df, schema)
    assert out.columns == ["a", "b", "c"] and out.collect()[0] == (1, "x", None)
    with pytest.raises(SchemaMismatch):
        conform_schema(spark.createDataFrame([("x",)], "b string"), schema)
    too_big = spark.createDataFrame([(1, 2**40)], "a long, c long")
    with pytest.raises(PySparkException):
        conform_schema(too_big, schema).collect()


def test_elapsed_hours_floors_each_end(spark):
    a = dt.datetime(2020, 1, 1, 0, 0, 0, 900000, tzinfo=UTC)
    b = dt.datetime(2020, 1, 1, 1, 0, 0, 100000, tzinfo=UTC)
    df = spark.createDataFrame([(a, b), (b, a), (a, None)], "s timestamp, e timestamp")
    assert [r[0] for r in df.select(elapsed_hours("s", "e")).collect()] == [1.0, -1.0, None]


def test_rank_all_does_not_depend_on_partitions(spark):
    df = spark.range(0, 200_000, 1, 4).select("id", ((F.col("id") * 7919) % 60_013).alias("v"))
    window = Window.orderBy(F.col("v").desc())
    want = df.withColumn("want", F.rank().over(window)).select("id", "want").cache()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            wrong = rank_all(df, "v").join(want, "id").where(F.col("rnk") != F.col("want"))
            assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        want.unpersist()


def test_sorts_give_the_rows_in_order(spark):
    df = spark.createDataFrame([(i * 37 % 101, i % 5) for i in range(300)], "a int, b int").repartition(7)
    rows = [tuple(r) for r in sort_multi_key(df, "b", "a").collect()]
    assert rows == sorted(rows, key=lambda r: (r[1], r[0]))
    values = [r.a for r in sort_single_key(df, "a", ascending=False).collect()]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("stored, declared, value", [
    ("double", T.LongType(), 1.7), ("decimal(10,3)", T.DecimalType(5, 2), Decimal("1.005")),
    ("bigint", T.IntegerType(), 1 << 40), ("string", T.LongType(), "x")])
def test_conform_schema_refuses_values_that_do_not_fit(spark, ansi, stored, declared, value):
    df = spark.createDataFrame([(value,)], f"a {stored}")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a "):
            conform_schema(df, T.StructType([T.StructField("a", declared)])).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
