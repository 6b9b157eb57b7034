"""Declared schemas of the rental tables.

Each column is ``(name, Spark SQL type, required)``.  Required columns are
the ones the store database never leaves NULL; a table that lacks one is
refused.  Every other declared column is nullable and may be absent from
the source, in which case it reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column lists of the store database, in its column order.
TABLE_COLUMNS: dict[str, list[tuple[str, str, bool]]] = {
    "category": [
        ("category_id", "bigint", True), ("name", "string", True),
        ("last_update", "timestamp", True)],
    "city": [
        ("city_id", "bigint", True), ("city", "string", True),
        ("country_id", "bigint", True), ("last_update", "timestamp", True)],
    "store": [
        ("store_id", "bigint", True), ("manager_staff_id", "bigint", True),
        ("last_update", "timestamp", True)],
    "film": [
        ("film_id", "bigint", True), ("title", "string", True),
        ("description", "string", False), ("release_year", "int", False),
        ("language_id", "bigint", True), ("original_language_id", "bigint", False),
        ("rental_duration", "int", True), ("rental_rate", "double", True),
        ("length", "int", False), ("replacement_cost", "double", True),
        ("rating", "string", False), ("last_update", "timestamp", True),
        ("special_features", "string", False), ("fulltext", "string", True)],
    "actor": [
        ("actor_id", "bigint", True), ("first_name", "string", True),
        ("last_name", "string", True), ("last_update", "timestamp", True)],
    "film_actor": [
        ("actor_id", "bigint", True), ("film_id", "bigint", True),
        ("last_update", "timestamp", True)],
    "film_category": [
        ("film_id", "bigint", True), ("category_id", "bigint", True),
        ("last_update", "timestamp", True)],
    "inventory": [
        ("inventory_id", "bigint", True), ("film_id", "bigint", True),
        ("store_id", "bigint", True), ("last_update", "timestamp", True)],
    "address": [
        ("address_id", "bigint", True), ("address", "string", True),
        ("address2", "string", False), ("district", "string", True),
        ("city_id", "bigint", False), ("postal_code", "string", False),
        ("phone", "string", False), ("last_update", "timestamp", True)],
    "patron": [
        ("customer_id", "bigint", True), ("store_id", "bigint", True),
        ("first_name", "string", True), ("last_name", "string", True),
        ("email", "string", False), ("address_id", "bigint", False),
        ("activebool", "boolean", False), ("create_date", "timestamp", True),
        ("last_update", "timestamp", True), ("active", "int", False)],
    "rental": [
        ("rental_id", "bigint", True), ("rental_date", "timestamp", True),
        ("inventory_id", "bigint", False), ("customer_id", "bigint", False),
        ("return_date", "timestamp", False), ("staff_id", "bigint", False),
        ("last_update", "timestamp", True)],
    "payment": [
        ("payment_id", "bigint", True), ("customer_id", "bigint", False),
        ("staff_id", "bigint", True), ("rental_id", "bigint", False),
        ("amount", "decimal(5,2)", False), ("payment_date", "timestamp", True)],
    "country": [
        ("country_id", "bigint", True), ("country", "string", True),
        ("last_update", "timestamp", True)],
    "language": [
        ("language_id", "bigint", True), ("name", "string", True),
        ("last_update", "timestamp", True)],
    "staff": [
        ("staff_id", "bigint", True), ("first_name", "string", True),
        ("last_name", "string", True), ("address_id", "bigint", False),
        ("email", "string", False), ("store_id", "bigint", True),
        ("active", "int", True), ("username", "string", True),
        ("password", "string", False), ("last_update", "timestamp", True)],
    "checkout": [
        ("rental_id", "bigint", False), ("channel", "string", False),
        ("distance_km", "double", False), ("planned_days", "int", False),
        ("reminder", "boolean", False)],
}

#: The fifteen tables of the store database.
DATABASE_TABLES: tuple[str, ...] = tuple(n for n in TABLE_COLUMNS if n != "checkout")
#: The twelve tables that the nightly reports read; the others are read only where needed.
TABLE_NAMES: tuple[str, ...] = tuple(
    n for n in DATABASE_TABLES if n not in ("country", "language", "staff"))


SPARK_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "decimal(5,2)": T.DecimalType(5, 2),
}


def table_schema(name: str) -> T.StructType:
    """The declared schema of a table as a ``StructType``."""
    return T.StructType([
        T.StructField(col, SPARK_TYPES[dtype], nullable=not required)
        for col, dtype, required in TABLE_COLUMNS[name]])


def required_columns(name: str) -> list[str]:
    return [col for col, _, required in TABLE_COLUMNS[name] if required]
