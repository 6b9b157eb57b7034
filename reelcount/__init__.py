"""Film-rental analytics on Spark.

The package reads the tables of a film-rental store chain (from Parquet
files or over JDBC), cleans the change feeds they arrive as, and computes
reports on films, actors, customers, stores and money.  Every query is a
Spark DataFrame plan: joins, aggregations and windows that Spark
partitions and shuffles across a cluster.

Layout:

* ``sources``   -- readers and writers: Parquet tables, JDBC, CSV report folders,
                   versioned tables for merges.
* ``functions`` -- column expressions (time arithmetic, text normal forms, flags).
* ``operators`` -- reusable DataFrame building blocks (current rows of a change
                   feed, join chains, ranking, top-k, fan-out sums, graphs).
* ``plans``     -- the queries themselves, one function per query.
* ``streaming`` -- Structured Streaming jobs over the rental change feed.
"""

from reelcount.session import build_session, use_utc
from reelcount.sources.tables import Tables, open_tables

__all__ = ["build_session", "use_utc", "Tables", "open_tables"]
