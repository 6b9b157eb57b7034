"""A word index of the film catalogue for the shop's website."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions.text import words
from reelcount.sources.files import commit_folder
from reelcount.sources.tables import Tables


def film_words(t: Tables) -> DataFrame:
    """One row per word and film, with the word's hits in title and description."""
    found = t.film.select("film_id", F.explode(F.concat(
        F.transform(words("title"), lambda w: F.struct(w.alias("word"), F.lit(1).alias("title"))),
        F.transform(words("description"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("title"))))).alias("_w"))
    return found.groupBy("_w.word", "film_id").agg(
        F.sum("_w.title").alias("title_hits"), F.sum(1 - F.col("_w.title")).alias("description_hits"))


def write_search_index(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """Write the index below ``path`` and return it.

    Rows are sorted by word across all files, so that Parquet's statistics lead
    a reader to the few row groups that hold a word; a word that nearly every
    film has may fill several files.  ``films`` counts the films with the word.
    """
    def write(staging: str) -> None:
        hits = film_words(t)
        hits.write.parquet(f"{staging}/hits")
        hits = spark.read.parquet(f"{staging}/hits")
        films = hits.groupBy("word").agg(F.count(F.lit(1)).alias("films"))
        (hits.join(films, "word").repartitionByRange("word", "film_id")
         .sortWithinPartitions("word", "film_id").write.parquet(f"{staging}/index"))

    commit_folder(spark, write, path)
    return spark.read.parquet(f"{path}/index")


def films_with_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word, read without the rest of the index."""
    folded = spark.createDataFrame([(word,)], "word string").select(words("word")).head()[0]
    if len(folded) != 1:
        raise ValueError(f"not a single word: {word!r}")
    return spark.read.parquet(f"{path}/index").where(F.col("word") == folded[0])
