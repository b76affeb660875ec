"""Jobs over a folder of tables.

Each job takes ``(spark, root, **parameters)``, reads the tables it needs
from ``root`` and returns a DataFrame.  Where the result can be stated in
plain SQL, the statement sits beside the job as a ``*_SQL`` constant; it
runs unchanged on DuckDB over the same Parquet files (one view per table)
and serves as an independent check of the Spark plan.
"""
