"""Approximate queries within their error bounds, PageRank against a direct
solve, title groups against plain Python, and models on held-out data."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import duck_for
from oracle import data_dir
from reelcount.operators.current import current_rentals
from reelcount.plans import estimates, learning, network
from reelcount.plans.catalog import duplicate_titles_normalized
from reelcount.sources.tables import open_tables

CUR = """WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER
         (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""


@pytest.fixture(scope="module")
def t01(spark):
    return open_tables(spark, data_dir("sf0.1"))


def test_approx_distinct_within_bounds(t01):
    got = {(r[0], r[1]): r[2] for r in
           estimates.approx_distinct_customers_by_store_month(t01).collect()}
    exact = dict(((r[0], r[1]), r[2]) for r in duck_for("sf0.1").execute(f"""{CUR}
        SELECT i.store_id, strftime(timezone('UTC', c.rental_date), '%Y-%m'),
               count(DISTINCT c.customer_id)
        FROM cur c JOIN inventory i USING (inventory_id) GROUP BY ALL""").fetchall())
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_error(t01):
    rows = duck_for("sf0.1").execute(f"""{CUR}
        SELECT fc.category_id, (CAST(floor(epoch(c.return_date)) AS BIGINT)
                               - CAST(floor(epoch(c.rental_date)) AS BIGINT)) / 3600.0
        FROM cur c JOIN inventory i USING (inventory_id)
        JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc USING (film_id)
        WHERE c.return_date IS NOT NULL""").fetchall()
    hours = defaultdict(list)
    for k, h in rows:
        hours[k].append(h)
    for r in estimates.approx_rental_hours_quantiles(t01).collect():
        values = np.sort(np.array(hours[r.category_id]))
        assert r.rentals == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert np.isclose(values, v).any()
            share = np.searchsorted(values, v + 1e-9, side="right") / len(values)
            assert abs(share - q) <= 0.01 + 1.0 / len(values)


def test_heavy_hitters_are_exact(t01):
    got = {r[0]: r[1] for r in estimates.heavy_hitter_films(t01, 0.001).collect()}
    counts = dict(duck_for("sf0.1").execute(f"""{CUR}
        SELECT i.film_id, count(*) FROM cur c JOIN inventory i USING (inventory_id)
        GROUP BY ALL""").fetchall())
    n = sum(counts.values())
    assert got == {f: c for f, c in counts.items() if c > 0.001 * n}


def test_sampled_revenue_is_repeatable_and_close(t01):
    a = {r[0]: (r[1], r[2]) for r in estimates.sampled_revenue_by_store(t01, 0.2, 5).collect()}
    b = {r[0]: (r[1], r[2]) for r in estimates.sampled_revenue_by_store(t01, 0.2, 5).collect()}
    assert a == b
    exact = dict(duck_for("sf0.1").execute(f"""{CUR}
        SELECT i.store_id, sum(p.amount) FROM (SELECT DISTINCT * FROM payment) p
        JOIN cur c USING (rental_id) JOIN inventory i ON i.inventory_id = c.inventory_id
        GROUP BY ALL""").fetchall())
    big = [s for s in exact if a.get(s, (0, 0))[0] >= 2000]
    assert big
    for s in big:
        assert abs(a[s][1] - float(exact[s])) <= 0.1 * float(exact[s])


def test_pagerank_solves_the_equation(spark):
    t = open_tables(spark, data_dir("odd"))
    got = {r[0]: r[1] for r in network.actor_costar_pagerank(t).collect()}
    pairs = {tuple(r) for r in t.film_actor.select("actor_id", "film_id").distinct().collect()}
    films = defaultdict(set)
    for actor, film in pairs:
        films[film].add(actor)
    actors = sorted({a for a, _ in pairs})
    index = {a: i for i, a in enumerate(actors)}
    nbrs = defaultdict(set)
    for cast in films.values():
        for a in cast:
            nbrs[a] |= cast - {a}
    n = len(actors)
    m = np.zeros((n, n))
    for a in actors:
        if nbrs[a]:
            for b in nbrs[a]:
                m[index[b], index[a]] = 1.0 / len(nbrs[a])
        else:
            m[:, index[a]] = 1.0 / n
    rank = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(actors)
    for a in actors:
        assert abs(got[a] - rank[index[a]]) <= 1e-4 * rank[index[a]]


def test_duplicate_titles_match_plain_python(spark):
    t = open_tables(spark, data_dir("odd"))
    groups = defaultdict(list)
    for film_id, title in t.film.select("film_id", "title").collect():
        norm = " ".join(unicodedata.normalize("NFKC", title).lower().split())
        groups[norm].append(film_id)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r[0]: (r[1], list(r[2])) for r in duplicate_titles_normalized(t).collect()}
    assert got == want


def test_recommendations_hit_held_out_rentals(spark, t01):
    history = learning.renters(t01)
    latest = (current_rentals(t01.rental).where(F.col("customer_id") != 1)
              .join(t01.inventory.select("inventory_id", "film_id"), "inventory_id"))
    last = latest.groupBy("customer_id").agg(
        F.max(F.struct("rental_date", "film_id")).alias("m")).select(
        "customer_id", F.col("m.film_id").alias("film_id"))
    train = history.join(last, ["customer_id", "film_id"], "left_anti")
    recs = learning.recommend_films(train, k=10)
    seen = recs.join(train, ["customer_id", "film_id"], "left_semi").count()
    assert seen == 0
    held = last.join(train.select("customer_id").distinct(), "customer_id", "left_semi")
    hits = held.join(recs, ["customer_id", "film_id"], "left_semi").count()
    films = t01.inventory.select("film_id").distinct().count()
    assert hits / held.count() > 10.0 / films


def test_segments_cover_every_renting_customer(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    seg = learning.customer_segments(t, k=4)
    renting = current_rentals(t.rental).where("customer_id IS NOT NULL") \
        .join(t.inventory.select("inventory_id"), "inventory_id") \
        .select("customer_id").distinct().count()
    assert seg.count() == renting == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_overdue_classifier_is_calibrated_on_held_out_rentals(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    scored = learning.overdue_return_classifier(t)
    stats = scored.agg(F.avg("label"), F.avg("probability"), F.min("probability"),
                       F.max("probability")).first()
    assert 0.0 <= stats[2] <= stats[3] <= 1.0
    assert abs(stats[0] - stats[1]) < 0.05
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                        labelCol="label").evaluate(scored)
    assert 0.7 <= auc < 1.0, auc
    still_out = t.rental.groupBy("rental_id").agg(F.max_by("return_date", "last_update").alias("r"))
    assert scored.join(still_out.where("r IS NULL"), "rental_id").isEmpty()
    # The joins have run once: what is returned reads their stored rows.
    assert not any("sf0.01" in path for path in scored.inputFiles())
