"""Job entry points. Each is called as `query(spark, data_dir)` and returns a DataFrame.

`data_dir` is read-only: the landing zone for ingestion queries, and a bronze layer for all others.
Jobs write their output tables to `target` if provided, and otherwise to a new scratch folder that
exists for the lifetime of the application.

`sql/` contains equivalent DuckDB SQL for most queries, and the tests compare the results.
"""
