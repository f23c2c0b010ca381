"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Where a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB
equivalent, and the tests compare the two results. Queries that write files use a new directory
under ``spark.checkpoint.dir``; the jobs in ``cardsignal.plans`` take a persistent output path.
"""
