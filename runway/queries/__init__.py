"""Named queries over a data folder holding the landed tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables ``ontime_rows``, ``dictionary_lines`` and ``airport_lookup``
under ``data_dir`` and returns its result lazily. Where a query's result can
be stated in plain SQL, a DuckDB text of it sits beside the function as a
constant ending in ``_SQL``; tests compare the two.
"""
