"""The queries, one function per query, each from a table catalog to a DataFrame."""
