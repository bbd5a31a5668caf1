"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` and returns its result as a DataFrame.  Jobs that change tables
write them under a fresh folder of the shared ``spark.checkpoint.dir``.

Where a job's result can be stated in plain SQL, the SQL sits beside it as a
constant ending in ``_SQL``; it reads the same tables registered as views under
their names and serves as an independent check of the job.
"""
