"""Predefined jobs and reports over a directory of the service's tables, each a function of `(spark, data_dir)`.

Plans never modify their input directory. Those that write tables use a new directory under
`spark.checkpoint.dir` and return the data read back from it. Each module has a companion `_sql`
module with equivalent DuckDB reference queries, and the tests compare their results.
"""
