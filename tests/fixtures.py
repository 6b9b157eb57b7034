"""Small rental tables built in the tests, with declared schemas.

Only the columns a test cares about need values; other required columns get
fixed defaults and nullable ones NULL.  All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from reelcount.schemas import table_schema
from reelcount.sources.tables import Tables

EPOCH = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
DEFAULTS = {"bigint": 0, "int": 0, "string": "", "double": 0.0, "boolean": False,
            "timestamp": EPOCH, "decimal(5,2)": Decimal("0.00")}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def frame(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]):
    schema = table_schema(table)
    out = []
    for row in rows:
        given = dict(zip(columns, row))
        values = []
        for f in schema.fields:
            if f.name in given:
                values.append(given[f.name])
            elif f.nullable:
                values.append(None)
            else:
                values.append(DEFAULTS[f.dataType.simpleString()])
        out.append(tuple(values))
    nullable = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame(out, nullable)


def tables(spark: SparkSession, spec: dict[str, tuple[list[str], list[tuple]]]) -> Tables:
    return Tables.from_frames({name: frame(spark, name, cols, rows)
                               for name, (cols, rows) in spec.items()})


def golden(spark: SparkSession) -> Tables:
    """A hand-sized catalog whose report answers can be worked out on paper."""
    d = Decimal
    return tables(spark, {
        "category": (["category_id", "name"],
                     [(1, "Children"), (2, "Drama"), (3, "Horror"), (4, "Empty")]),
        "film": (["film_id", "title"], [(i, f"F{i}") for i in range(1, 7)]),
        "film_category": (["film_id", "category_id"],
                          [(1, 1), (2, 1), (3, 1), (3, 2), (4, 2), (5, 3), (99, 2), (1, 1)]),
        "actor": (["actor_id", "first_name", "last_name"],
                  [(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", "Roe"), (4, "Ann", "Lee"),
                   (5, "Di", "Fox"), (6, "Ed", "Poe")]),
        "film_actor": (["actor_id", "film_id"],
                       [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 3), (4, 2), (4, 3),
                        (5, 1), (6, 4), (6, 4)]),
        "store": (["store_id", "manager_staff_id"], [(1, 10), (2, 20)]),
        "inventory": (["inventory_id", "film_id", "store_id"],
                      [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 4, 2), (5, 4, 2), (6, 4, 1),
                       (7, 6, 1), (8, 4, 1)]),
        "city": (["city_id", "city"],
                 [(1, "Avon"), (2, "Port-Vale"), (3, "Brook"), (4, "alder"), (5, "Ash")]),
        "address": (["address_id", "city_id"], [(1, 1), (2, 2), (3, 3), (4, 4)]),
        "patron": (["customer_id", "address_id", "activebool"],
                   [(1, 1, True), (2, 1, False), (3, 2, True), (4, 3, False), (5, 4, None)]),
        "rental": (["rental_id", "inventory_id", "customer_id", "staff_id", "rental_date",
                    "return_date", "last_update"], [
            (1, 1, 1, 10, ts("2020-01-01 00:00:00.900"), ts("2020-01-01 10:00:00.100"),
             ts("2020-01-02 00:00:00")),
            (2, 2, 2, 10, ts("2020-01-01 00:00:00"), ts("2020-01-01 01:30:00"),
             ts("2020-01-02 00:00:00")),
            (3, 3, 3, 20, ts("2020-01-01 00:00:00"), ts("2020-01-01 04:00:00"),
             ts("2020-01-02 00:00:00")),
            (3, 3, 3, 20, ts("2020-01-01 00:00:00"), None, ts("2020-01-01 00:00:00")),
            (4, 1, 4, 30, ts("2020-01-02 00:00:00"), ts("2020-01-02 02:00:00"),
             ts("2020-01-03 00:00:00")),
            (5, 4, 5, 20, ts("2020-01-01 00:00:00"), None, ts("2020-01-01 00:00:00")),
            (5, 4, 5, 20, ts("2020-01-01 00:00:00"), None, ts("2020-01-01 00:00:00"))]),
        "payment": (["payment_id", "rental_id", "staff_id", "amount"],
                    [(1, 1, 10, d("5.00")), (2, 2, 10, d("3.00")), (3, 3, 20, d("2.00")),
                     (4, 4, 30, d("4.00")), (5, 5, 20, d("1.00")), (5, 5, 20, d("1.00"))]),
    })
