"""The table catalog: the twelve rental tables, opened lazily by name.

A query never knows where its tables come from.  It receives a ``Tables``
mapping whose entries are DataFrames already given their declared names and
types (``conform_schema``), whether they were read from Parquet files, over
JDBC, or built in a test.  Nothing is read until Spark runs a plan, and a
table that no plan uses is never opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.schemas import TABLE_COLUMNS, TABLE_NAMES, table_schema


class SchemaMismatch(ValueError):
    """A table lacks a required column of its declared schema."""


def fits(column: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """Whether a non-NULL value can be given its declared type without loss.

    Independent of the session's ANSI setting.  Numbers must be the same
    after the cast: a fraction does not fit a whole number, nor a third
    decimal an amount of money.
    """
    value = column.try_cast(declared)
    whole = (T.IntegralType, T.DecimalType)
    if isinstance(stored, T.NumericType) and isinstance(declared, whole):
        return F.coalesce(value.try_cast(stored) == column, F.lit(False))
    return value.isNotNull()


def conform_schema(df: DataFrame, schema: T.StructType,
                   required: list[str] | None = None) -> DataFrame:
    """Give ``df`` the declared names, order and types of ``schema``.

    Columns are matched by name, not position.  A declared column missing
    from ``df`` raises ``SchemaMismatch`` if it is required (non-nullable in
    ``schema`` or listed in ``required``) and becomes NULL otherwise.
    Undeclared columns are dropped.  A value that does not fit its declared
    type (see ``fits``) fails the job instead of turning into NULL.
    """
    present = {c.lower(): c for c in df.columns}
    must = {f.name for f in schema.fields if not f.nullable} | set(required or [])
    missing = [f.name for f in schema.fields
               if f.name.lower() not in present and f.name in must]
    if missing:
        raise SchemaMismatch(f"missing required columns: {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            column, stored = F.col(f"`{source}`"), df.schema[source].dataType
            if stored != field.dataType:
                wrong = F.raise_error(F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "),
                                               column.cast("string"))).cast(field.dataType)
                column = F.when(column.isNull() | fits(column, stored, field.dataType),
                                column.try_cast(field.dataType)).otherwise(wrong)
            cols.append(column.alias(field.name))
    return df.select(*cols)


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from table name to its conformed DataFrame.

    Attribute access works too: ``t.rental`` is ``t["rental"]``.
    """

    def __init__(self, loader: Callable[[str], DataFrame],
                 names: tuple[str, ...] = TABLE_NAMES):
        self._loader = loader
        self._names = names
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Tables":
        """Tables from DataFrames already in hand, conformed to their schemas."""
        return cls(lambda name: conform_schema(frames[name], table_schema(name)),
                   names=tuple(n for n in TABLE_COLUMNS if n in frames))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def derived(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A frame computed from the tables, made once per catalog."""
        if name not in self._derived:
            self._derived[name] = make()
        return self._derived[name]

    def pin(self, name: str, frame: DataFrame) -> None:
        """Use ``frame`` (e.g. a checkpointed one) for the derived frame ``name``."""
        self._derived[name] = frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform_schema(df, table_schema(name))


def open_tables(spark: SparkSession, root: str) -> Tables:
    """The rental tables stored as Parquet under ``root``."""
    return Tables(lambda name: read_parquet_table(spark, root, name), tuple(TABLE_COLUMNS))


def declared_columns(name: str) -> list[str]:
    return [c for c, _, _ in TABLE_COLUMNS[name]]
