"""Households: customer accounts linked by a shared email or address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.text import normalize_email
from reelcount.operators.graph import linked_groups
from reelcount.sources.tables import Tables


def customer_household_groups(t: Tables) -> DataFrame:
    """Household of each account: those it shares an email or address with, and so on.

    Each account is linked to the smallest one with the same email or address,
    not to all of them, so an address shared by many gives one link per account.
    """
    accounts = t.patron.select("customer_id", "address_id", normalize_email("email").alias("email"))
    links = []
    for shared in ("address_id", "email"):
        having = accounts.where(F.col(shared).isNotNull()).select("customer_id", shared)
        first = having.groupBy(shared).agg(F.min("customer_id").alias("first"),
                                           F.count(F.lit(1)).alias("_n")).where("_n > 1")
        links.append(having.join(first, shared).select("customer_id", "first"))
    groups = linked_groups(links[0].unionByName(links[1]), "customer_id", "first")
    named = t.patron.select("customer_id").join(
        groups, F.col("customer_id") == F.col("vertex"), "left").select(
        "customer_id", F.coalesce("component_id", "customer_id").alias("household_id"))
    members = named.groupBy("household_id").agg(F.count(F.lit(1)).alias("members"))
    return named.join(members, "household_id").select("customer_id", "household_id", "members")


CUSTOMER_HOUSEHOLD_GROUPS_SQL = r"""
WITH RECURSIVE a AS (
  SELECT customer_id, address_id,
         nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM patron),
link AS (SELECT DISTINCT x.customer_id AS u, y.customer_id AS v FROM a x JOIN a y
         ON x.address_id = y.address_id OR x.email = y.email),
reach AS (SELECT customer_id AS u, customer_id AS v FROM a
          UNION SELECT r.u, l.v FROM reach r JOIN link l ON l.u = r.v),
h AS (SELECT u AS customer_id, min(v) AS household_id, count(*) AS members FROM reach GROUP BY u)
SELECT customer_id, household_id, members FROM h
"""
