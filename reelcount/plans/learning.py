"""Models learned from rental history: recommendations, segments, overdue risk.

* ``film_recommendations`` -- item-to-item collaborative filtering: films
  rented by largely the same customers (the exact, prefix-filtered overlap
  join of ``operators.similarity``) are scored for each customer against the
  films they have rented.  Every step is a join or an aggregation; no
  customer is paired with every film.
* ``customer_segments`` -- k-means (Spark ML) on standardized recency,
  frequency, money and the share of rentals in each category.
* ``overdue_return_classifier`` -- logistic regression (Spark ML) on what is
  known when a copy is lent (film terms, price, time, store, checkout notes),
  trained on earlier rentals and scored on later ones.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcount.functions.time import days_between, plus_days, utc_timestamp
from reelcount.operators.current import distinct_pairs, distinct_payments
from reelcount.operators.rentals import current_with_copy
from reelcount.operators.similarity import overlap_pairs
from reelcount.session import checkpoint_dir
from reelcount.sources.tables import Tables

WALK_IN = (1,)
AS_OF = "2026-01-01 00:00:00"


def renters(t: Tables, excluded=WALK_IN) -> DataFrame:
    """Distinct (customer_id, film_id) of current rentals of existing copies."""
    return (current_with_copy(t, "customer_id")
            .where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(list(excluded)))
            .select("customer_id", "film_id").distinct())


def recommend_films(history: DataFrame, k: int = 10, min_common: int = 3,
                    min_jaccard: float = 0.05) -> DataFrame:
    """Top ``k`` unseen films per customer from ``history`` (customer_id, film_id).

    score(c, f) = Σ over films g rented by c of jaccard(g, f), over film
    pairs sharing at least ``min_common`` renters with Jaccard at least
    ``min_jaccard`` (on held-out last rentals, 3 and 0.05 hit as often as
    looser thresholds at a third of the cost); films the customer has
    rented are not recommended.  Ties are broken by film_id.
    """
    pairs = overlap_pairs(history, "film_id", "customer_id", min_common, min_jaccard)
    similar = (pairs.select(F.col("a").alias("seen"), F.col("b").alias("film_id"), "jaccard")
               .unionByName(pairs.select(F.col("b").alias("seen"), F.col("a").alias("film_id"),
                                         "jaccard")))
    seen = history.select("customer_id", F.col("film_id").alias("seen"))
    scored = (seen.join(similar, "seen")
              .groupBy("customer_id", "film_id").agg(F.sum("jaccard").alias("score"))
              .join(history, ["customer_id", "film_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "film_id")
    return (scored.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def film_recommendations(t: Tables, k: int = 10) -> DataFrame:
    """Up to ``k`` films for each customer, from all customers' rental history."""
    known = renters(t).join(t.film.select("film_id"), "film_id", "left_semi")
    return recommend_films(known, k).select("customer_id", "film_id", "score", "rank")


def customer_features(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Per renting customer: recency (days), frequency, money and category shares."""
    cutoff = utc_timestamp(as_of)
    rentals = current_with_copy(t, "customer_id", "rental_date").where(
        F.col("customer_id").isNotNull())
    base = rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("rental_date").alias("_latest"))
    money = (distinct_payments(t.payment).groupBy("customer_id")
             .agg(F.sum("amount").cast("double").alias("monetary")))
    categories = sorted(r[0] for r in t.category.select("category_id").distinct().collect())
    shares = (rentals.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
              .groupBy("customer_id").pivot("category_id", categories)
              .agg(F.count(F.lit(1))))
    cat_cols = [F.coalesce(F.col(str(c)), F.lit(0)).alias(f"cat_{c}") for c in categories]
    features = (base.join(money, "customer_id", "left").join(shares, "customer_id", "left")
                .select("customer_id", days_between("_latest", cutoff).alias("recency_days"),
                        "frequency", F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
                        *cat_cols))
    return features.select(
        "customer_id", "recency_days", "frequency", "monetary",
        *[(F.col(f"cat_{c}") / F.col("frequency")).alias(f"cat_{c}") for c in categories])


def customer_segments(t: Tables, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment of each renting customer (k-means over standardized features).

    Rentals and money enter as logarithms, and the shared walk-in account is
    left out of the fit: its thousands of rentals would set the scale for all
    others.  It is then put into the segment it is nearest to.
    """
    features = customer_features(t)
    scaled = features.withColumns({
        "_rentals": F.log1p("frequency"),
        "_money": F.log1p(F.greatest("monetary", F.lit(0.0)))})
    inputs = [c for c in scaled.columns if c not in ("customer_id", "frequency", "monetary")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(scaled.where(~F.col("customer_id").isin(list(WALK_IN))))
    return model.transform(scaled).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary")


def checkout_notes(t: Tables) -> DataFrame:
    """What was noted when each rental was made, one row per rental."""
    noted = F.struct("planned_days", "distance_km", "reminder", "channel")
    return (t.checkout.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.min(noted).alias("_noted")).select("rental_id", "_noted.*"))


def overdue_examples(t: Tables) -> DataFrame:
    """Returned current rentals with features known at rental time and ``label`` 1
    when returned after the due date.  Missing notes are marked as such."""
    rentals = current_with_copy(t, "rental_id", "customer_id", "rental_date", "return_date") \
        .where(F.col("return_date").isNotNull())
    films = t.film.select(
        "film_id", "rental_duration",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rental_rate", "replacement_cost", "length")],
        F.upper(F.trim(F.coalesce("rating", F.lit("NONE")))).alias("rating"))
    late = F.col("return_date") > plus_days("rental_date", "rental_duration")
    planned, distance = F.col("planned_days"), F.col("distance_km")
    return (rentals.join(films.where(F.col("rental_duration").isNotNull()), "film_id")
            .join(checkout_notes(t), "rental_id", "left").select(
        "rental_id", "rental_date", "rental_duration", "rental_rate", "replacement_cost",
        "length", "rating", F.col("store_id").cast("string").alias("store"),
        F.hour("rental_date").cast("double").alias("hour"),
        F.weekday("rental_date").cast("double").alias("weekday"),
        F.coalesce(planned - F.col("rental_duration"), F.lit(0)).alias("planned_over"),
        planned.isNull().cast("double").alias("no_plan"),
        F.coalesce(distance, F.lit(0.0)).alias("distance"),
        distance.isNull().cast("double").alias("no_distance"),
        F.coalesce(F.col("reminder").cast("string"), F.lit("none")).alias("reminder"),
        F.lower(F.trim(F.coalesce("channel", F.lit("none")))).alias("channel"),
        F.when(late, 1).otherwise(0).alias("label")))


def overdue_return_classifier(t: Tables, train_before: str = "2025-07-01 00:00:00") -> DataFrame:
    """Late-return probability of each returned rental from ``train_before`` on,
    from a model trained on the rentals before it.  Rows: rental_id, label,
    probability (of a late return) and prediction.

    The examples are joined once and stored in the checkpoint folder: every stage of
    the model reads all of them, and would otherwise repeat the joins.
    """
    spark = t.rental.sparkSession
    path = f"{checkpoint_dir(spark)}/overdue-examples-{uuid.uuid4().hex}"
    overdue_examples(t).write.parquet(path)
    examples = spark.read.parquet(path)
    split = utc_timestamp(train_before)
    train = examples.where(F.col("rental_date") < split)
    test = examples.where(F.col("rental_date") >= split)
    kinds = ["rating", "store", "reminder", "channel"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=kinds, outputCols=[f"_{c}" for c in kinds], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}" for c in kinds], outputCols=[f"_{c}_v" for c in kinds],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["rental_duration", "rental_rate", "replacement_cost", "length",
                                   "hour", "weekday", "planned_over", "no_plan", "distance",
                                   "no_distance", *[f"_{c}_v" for c in kinds]],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    scored = pipeline.fit(train).transform(test)
    probability = vector_to_array("probability")[1]
    return scored.select("rental_id", "label", probability.alias("probability"),
                         (probability >= 0.5).cast("int").alias("prediction"))
