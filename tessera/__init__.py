"""tessera: sales, library, payroll, document, graph and change-log jobs written as
Spark DataFrame and SQL plans.

Sub-packages:

* ``sources``   reading and writing tables and document collections
* ``functions`` column expressions: JSON field text, validators, safe casts
* ``operators`` DataFrame-to-DataFrame jobs (reports, table changes, checks, ...)
* ``plans``     named jobs that bind the operators to a folder of Parquet tables
* ``streaming`` Structured Streaming jobs that keep a table current from a log

``python -m tessera --list`` lists the named jobs; ``python -m tessera JOB TABLES_DIR
OUTPUT`` runs one and writes its result.
"""

__version__ = "0.1.0"
