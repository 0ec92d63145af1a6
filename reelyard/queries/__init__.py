"""Job entry points that run against a data directory.

Each public function in the job modules takes a SparkSession and the source table directory, and returns a
DataFrame. Jobs that also write tables or quarantine rows take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

``sql/`` contains independent DuckDB reference implementations of most jobs; the tests compare the results.
"""
