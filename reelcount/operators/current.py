"""Current rows of change feeds and duplicate-free tables.

``rental`` arrives as a change feed: a rental_id can have an early row (copy
still out) and a later row (return filled in), plus exact copies of either.
The current rental is the row with the greatest ``last_update``.  Rows equal
in key and version are identical, so picking the greatest
``(last_update, other columns)`` struct per key is deterministic.

The pick is one hash aggregation keyed by rental_id: Spark combines rows on
the map side before the shuffle, and since a rental_id has only a handful of
versions, no key is hot whatever the data's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
                T.FloatType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED_WIDTH)


def current_rows(feed: DataFrame, key: str | Sequence[str] = "rental_id",
                 version: str = "last_update") -> DataFrame:
    """Per key, the row with the greatest ``version``; copies collapse to one.

    Columns keep their names and order.  When every column is fixed-width
    (as in ``rental``), each is taken with ``max_by(column, version)``: the
    aggregation buffers are then fixed-width and Spark uses hash
    aggregation, combining rows on the map side without sorting.  Rows equal
    in key and version are identical, so the columns all come from the same
    row.  Otherwise the greatest ``(version, columns...)`` struct is taken.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in feed.columns if c not in keys and c != version]
    types = dict((f.name, f.dataType) for f in feed.schema.fields)
    if all(_fixed_width(types[c]) for c in rest):
        latest = feed.groupBy(*keys).agg(
            F.max(version).alias(version),
            *[F.max_by(c, version).alias(c) for c in rest])
        return latest.select(*feed.columns)
    latest = feed.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}")
                           for c in feed.columns])


def current_rentals(rental: DataFrame) -> DataFrame:
    """Current rentals: per rental_id, the row with the greatest last_update."""
    return current_rows(rental, "rental_id", "last_update")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payments with exact copies removed.

    Rows equal in payment_id are copies, so de-duplicating on the key alone
    gives the same rows as comparing whole rows, with a narrower shuffle key.
    """
    return payment.dropDuplicates(["payment_id"])


def distinct_pairs(bridge: DataFrame, *cols: str) -> DataFrame:
    """Distinct ``cols`` of a bridge table such as film_actor or film_category.

    Copies of a bridge row differ at most in ``last_update``; the pair is what
    counts.
    """
    return bridge.select(*cols).dropDuplicates()


def current_rentals_of(t) -> DataFrame:
    """Current rentals of a table catalog, shared by every query on that catalog.

    A job that runs several queries can ``pin`` a checkpointed copy so the
    rental table is shuffled once rather than once per query.
    """
    return t.derived("current_rentals", lambda: current_rentals(t.rental))
