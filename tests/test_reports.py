"""The seven reports on a hand-sized catalog, and the job that writes them.

Answers are worked out on paper; the catalog carries a superseded rental
row, repeated rows, an orphan bridge row, an empty category, NULL flags and
an unreturned rental.
"""

from __future__ import annotations

import os

import pytest

from fixtures import golden
from reelcount.plans import reports
from reelcount.sources.files import read_csv_folder, sink_csv, sink_csv_sharded


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category(t):
    assert rows(reports.films_per_category(t)) == [("Horror", 1), ("Drama", 2), ("Children", 3)]


def test_top_actors_by_rental_hours(t):
    assert rows(reports.top_actors_by_rental_hours(t)) == [
        (6, "Ed", "Poe", None), (4, "Ann", "Lee", 5.5), (5, "Di", "Fox", 12.0),
        (2, "Bo", "Kim", 13.5), (3, "Cy", "Roe", 16.0), (1, "Ann", "Lee", 17.5)]


def test_top_actors_by_rental_hours_cut(t):
    assert [r[0] for r in rows(reports.top_actors_by_rental_hours(t, k=2))] == [3, 1]


def test_top_category_by_store_payments(t):
    assert rows(reports.top_category_by_store_payments(t)) == [("Drama", 25.0)]


def test_films_not_in_inventory(t):
    assert rows(reports.films_not_in_inventory(t)) == [(5, "F5")]


def test_top_actors_in_category(t):
    assert sorted(rows(reports.top_actors_in_category(t))) == [
        (1, "Ann", "Lee", 3), (2, "Bo", "Kim", 2), (3, "Cy", "Roe", 2), (4, "Ann", "Lee", 2)]


def test_customer_activity_by_city(t):
    got = rows(reports.customer_activity_by_city(t))
    assert sorted(got) == [(1, "Avon", 1, 1), (2, "Port-Vale", 1, 0), (3, "Brook", 0, 1),
                           (4, "alder", 0, 0), (5, "Ash", 0, 0)]
    assert [r[3] for r in got] == sorted(r[3] for r in got)


def test_top_category_per_city(t):
    got = rows(reports.top_category_per_city(t))
    assert sorted(got) == [("Avon", "Children", 11.5), ("Port-Vale", "Children", 4.0),
                           ("Port-Vale", "Drama", 4.0), ("alder", "Drama", 0.0)]
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)


def test_csv_sink_keeps_values_and_refuses_overwrite(spark, scratch_dir):
    # Made-up values with commas, quotes, blanks, empty strings and NULLs.
    values = [("a,b", 'say "hi"'), ("  padded ", ""), (None, "x"), ("line\nbreak", None)]
    df = spark.createDataFrame(values, "a string, b string")
    path = os.path.join(scratch_dir, "out")
    sink_csv(df, path)
    back = read_csv_folder(spark, path, df.schema)
    # Reading cannot tell an empty string from NULL; the written text can.
    assert sorted(rows(back), key=str) == sorted(
        [tuple(None if v == "" else v for v in r) for r in values], key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.startswith("part-"))
    assert '  padded ,""' in text and "\n,x\n" in "\n" + text
    with pytest.raises(Exception):
        sink_csv(df, path)


def test_sharded_sink_writes_n_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sharded")
    sink_csv_sharded(spark.range(100), path, n=3)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
