"""Ready-made jobs over the landed tables.

Each public function takes a SparkSession and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame.  Functions that write
outputs (the file jobs, loads and stream runners) write below the session's
checkpoint folder, ``spark.checkpoint.dir``, which on a cluster names shared
storage.  Where a query's result can be stated in SQL, the module holds it as
a constant named ``<QUERY>_SQL`` over views named after the tables.
"""
