"""Entry points for running jobs and analyses on a directory of Parquet tables.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame. It uses the models
configured in the session, falling back to stubs, and writes any output to a new directory under
``spark.checkpoint.dir``. Functions that make paid model calls also accept a ``run_dir``; rerunning
with the same one makes only the missing calls. Each module has a ``*_sql`` counterpart that defines
the expected results for the stub models in DuckDB SQL, and the tests compare the two.
"""
