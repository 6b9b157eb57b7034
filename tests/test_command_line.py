"""The command lines: any query to Parquet, and the nightly report job."""

from __future__ import annotations

import os

from oracle import data_dir
from reelcount.__main__ import main as run_query
from reelcount.__main__ import query_names


def test_query_names_cover_the_reports():
    names = query_names()
    assert {"films_per_category", "top_category_per_city", "rental_reports_job"} <= set(names)


def test_any_query_to_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "films_per_category")
    run_query(["films_per_category", data_dir("sf0.001"), out])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"name", "count_of_films"}
