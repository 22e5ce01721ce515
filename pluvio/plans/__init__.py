"""Named jobs: each takes ``(spark, tables_dir)``, reads the tables it needs and returns a DataFrame.

Where a job's result can be stated in plain SQL, the module defining the job also
holds that SQL (a constant ending in ``_SQL``) written for DuckDB over the same
tables registered as views under their names; the tests compare the two.
"""
