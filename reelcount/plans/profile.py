"""Profiles of tables as they are stored."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.schemas import TABLE_COLUMNS

#: Longer values are counted by their digest, which keeps long texts out of the shuffle.
_LONGEST = 64


_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _cell(column: int, field: T.StructField) -> F.Column:
    """The column's number and a value that is equal exactly where the column's values are.

    Counting holds every different value of a task's rows, so a value is a 64-bit
    number where its type allows and a text only elsewhere.  Texts of blank strings,
    and only those, begin with a space.
    """
    value = F.col(f"`{field.name}`")
    number, text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    if isinstance(field.dataType, _NUMBERS):
        number = value.cast("bigint")
    elif isinstance(field.dataType, T.TimestampType):
        number = F.unix_micros(value)
    else:
        blank = F.lit(False)
        if isinstance(field.dataType, T.StringType):
            blank = F.trim(value) == ""
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 is 0.0
        text = value.cast("string")
        long = F.length(text) > _LONGEST
        text = F.concat(F.when(blank, " ").when(long, "#").otherwise("="),
                        F.when(long, F.sha2(text, 256)).otherwise(text))
    return F.struct(F.lit(column).alias("column"), number.alias("number"), text.alias("text"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and the most frequent value's rows of every column.

    Each table is read once.  Equal values of a column are counted before and
    after one shuffle, so a value that fills a column is no burden to any task.
    """
    names = [(name, column) for name, df in tables.items() for column in df.columns]
    cells = [df.select(F.inline(F.array(*[_cell(names.index((name, f.name)), f) for f in df.schema.fields])))
             for name, df in tables.items()]
    values = (reduce(DataFrame.unionByName, cells).groupBy("column", "number", "text")
              .agg(F.count(F.lit(1)).alias("n")))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    found = values.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~present, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("text").startswith(" "), F.col("n"))).alias("blanks"),
        F.count(F.when(present, 1)).alias("distinct_values"),
        F.max(F.when(present, F.col("n"))).alias("most_common"))
    # Empty tables have columns too.
    every = cells[0].sparkSession.createDataFrame(
        [(i, *name) for i, name in enumerate(names)], "column int, table_name string, column_name string")
    return every.join(found, "column", "left").drop("column").na.fill(0)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if kind == "string" else "0")
    + f" AS blanks, count(DISTINCT {c}) AS distinct_values, coalesce((SELECT max(n) FROM (SELECT count(*) AS n "
      f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS most_common FROM {t}"
    for t, columns in TABLE_COLUMNS.items() for c, kind, _ in columns)
