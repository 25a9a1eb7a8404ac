"""Query entry points. Each is called as `query(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables listed in `gridwear.queries.data`. Queries that persist their
results also accept an `output_dir`, which defaults to a temporary directory deleted on exit.
"""
