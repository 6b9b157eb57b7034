"""Who works with whom, and which films share their audience.

The co-star graph links two actors who appear in one film; only
``film_actor`` is read, so films and actors need not exist in their own
tables.  Pair queries use the prefix-filtered overlap join of
``operators.similarity``; components and distances run on the actor-film
membership rows (``operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.operators.current import distinct_pairs
from reelcount.operators.graph import (bipartite_components, bipartite_hops,
                                       co_member_pagerank)
from reelcount.operators.ranking import top_k
from reelcount.operators.rentals import current_with_copy
from reelcount.operators.similarity import overlap_pairs
from reelcount.sources.tables import Tables


def _cast(t: Tables) -> DataFrame:
    return distinct_pairs(t.film_actor, "actor_id", "film_id")


def actor_costar_pairs(t: Tables, min_shared: int = 3) -> DataFrame:
    """Pairs of actors (actor_a < actor_b) sharing at least ``min_shared`` films."""
    pairs = overlap_pairs(_cast(t), "actor_id", "film_id", min_overlap=min_shared,
                          a="actor_a", b="actor_b")
    return pairs.select("actor_a", "actor_b", F.col("common").alias("shared"))


def actor_costar_components(t: Tables) -> DataFrame:
    """Connected groups of co-stars, each labelled by its smallest actor_id."""
    return bipartite_components(_cast(t), "actor_id", "film_id")


def most_filmed_actor(t: Tables):
    """The actor with the most distinct films (smallest id among ties), or None."""
    counts = _cast(t).groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    row = top_k(counts, "films", 1, tie_breakers=["actor_id"]).first()
    return None if row is None else row["actor_id"]


def actor_costar_distance(t: Tables, source=None) -> DataFrame:
    """Co-star hops from ``source`` (default: the most filmed actor) to each reachable actor."""
    if source is None:
        source = most_filmed_actor(t)
    return bipartite_hops(_cast(t), "actor_id", "film_id", source)


def actor_costar_pagerank(t: Tables, damping: float = 0.85) -> DataFrame:
    """PageRank of every actor in the co-star graph (distinct neighbours, unweighted)."""
    return co_member_pagerank(_cast(t), "actor_id", "film_id", damping)


def similar_films_by_renters(t: Tables, excluded=(1,), min_common: int = 5,
                             min_jaccard: float = 0.1) -> DataFrame:
    """Pairs of films (film_a < film_b) rented by largely the same customers.

    Renters exclude NULL customers and the ``excluded`` accounts (the shared
    walk-in account by default).
    """
    renters = (current_with_copy(t, "customer_id")
               .where(F.col("customer_id").isNotNull()
                      & ~F.col("customer_id").isin(list(excluded)))
               .select("film_id", "customer_id"))
    return overlap_pairs(renters, "film_id", "customer_id", min_overlap=min_common,
                         min_jaccard=min_jaccard, a="film_a", b="film_b")


# SQL (DuckDB dialect) stating what each query returns.
FA = "(SELECT DISTINCT actor_id, film_id FROM film_actor)"

ACTOR_COSTAR_PAIRS_SQL = f"""
SELECT x.actor_id AS actor_a, y.actor_id AS actor_b, count(*) AS shared
FROM {FA} x JOIN {FA} y ON x.film_id = y.film_id AND x.actor_id < y.actor_id
GROUP BY ALL HAVING count(*) >= 3
"""

ACTOR_COSTAR_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT x.actor_id AS a, y.actor_id AS b
  FROM {FA} x JOIN {FA} y ON x.film_id = y.film_id),
reach(a, b) AS (
  SELECT a, b FROM e
  UNION
  SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a)
SELECT a AS actor_id, min(b) AS component_id FROM reach GROUP BY a
"""

ACTOR_COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE src AS (
  SELECT actor_id FROM {FA} GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1),
e AS (SELECT DISTINCT x.actor_id AS a, y.actor_id AS b
      FROM {FA} x JOIN {FA} y ON x.film_id = y.film_id AND x.actor_id <> y.actor_id),
bfs(actor_id, hops) AS (
  SELECT actor_id, 0 FROM src
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON e.a = bfs.actor_id WHERE bfs.hops < 50)
SELECT actor_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY actor_id
"""

SIMILAR_FILMS_BY_RENTERS_SQL = """
WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT DISTINCT i.film_id, c.customer_id FROM cur c JOIN inventory i USING (inventory_id)
      WHERE c.customer_id IS NOT NULL AND c.customer_id <> 1),
n AS (SELECT film_id, count(*) AS n FROM r GROUP BY film_id),
p AS (SELECT x.film_id AS film_a, y.film_id AS film_b, count(*) AS common
      FROM r x JOIN r y ON x.customer_id = y.customer_id AND x.film_id < y.film_id GROUP BY ALL)
SELECT film_a, film_b, common, common / (na.n + nb.n - common) AS jaccard
FROM p JOIN n na ON na.film_id = film_a JOIN n nb ON nb.film_id = film_b
WHERE common >= 5 AND common / (na.n + nb.n - common) >= 0.1
"""
