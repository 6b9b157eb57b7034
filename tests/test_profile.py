"""Column profiles of small tables whose odd values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from reelcount.plans.profile import column_profile

UTC = dt.timezone.utc


def test_profile_tells_values_apart_exactly(spark):
    old, late = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)
    long = "x" * 70
    rows = [(1, 0.0, "", old, True), (1, -0.0, " ", old, False), (2, float("nan"), " " * 70, late, None),
            (None, float("nan"), " " * 71, late + dt.timedelta(microseconds=1), True),
            (2**62, None, long, None, True), (2**62 + 1, 0.5, long + "y", late, True), (1, 0.5, "a", late, True),
            (1, 0.5, "A", late, True), (1, 0.5, "a ", late, True), (1, 0.5, None, late, True)]
    kinds = "whole long, real double, words string, at timestamp, flag boolean"
    tables = {"odd": spark.createDataFrame(rows, kinds), "empty": spark.createDataFrame([], "whole long")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profile(tables).collect()}
    assert got == {  # rows, nulls, blanks, distinct values, rows of the most common one
        ("odd", "whole"): (10, 1, 0, 4, 6), ("odd", "real"): (10, 1, 0, 3, 5),
        ("odd", "words"): (10, 1, 4, 9, 1), ("odd", "at"): (10, 1, 0, 3, 6),
        ("odd", "flag"): (10, 1, 0, 2, 8), ("empty", "whole"): (0, 0, 0, 0, 0)}


def test_profile_counts_numbers_and_times_without_texts(spark):
    """Names and formatted values beside every counted value would fill the tasks' memory."""
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC))], "id long, at timestamp")
    plan = column_profile({"t": rows})._jdf.queryExecution().optimizedPlan().toString()
    assert "unix_micros(at" in plan
    assert "cast(id" not in plan and "cast(at" not in plan
