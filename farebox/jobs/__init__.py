"""Jobs: one function ``(spark, root, **parameters) -> DataFrame`` per named query.

``root`` is a folder holding each input table as ``<name>.parquet``. Jobs
that write (lakes, tables, stream sinks) do so in a fresh folder under the
cluster's shared checkpoint folder and return what they wrote, read back.
Where a query's result can be stated in SQL, a ``*_SQL`` constant beside it
states it over the same tables for tests.
"""
