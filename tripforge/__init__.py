"""tripforge: Spark-native preparation and analysis of taxi trip records.

The package is organised by role:

* ``sources``    - declared table schemas, file scans and sinks, write-once
                   stage tables and the warehouse loader.
* ``functions``  - column-expression helpers (dates, text, statistics) that
                   compile to built-in Spark expressions.
* ``operators``  - DataFrame -> DataFrame building blocks: cleaning,
                   deduplication, imputation, outlier repair, binning,
                   encoding, enrichment, profiling and distribution tables.
* ``plans``      - the jobs and analytical questions composed from the
                   operators, each a function of ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over arriving trip files.
"""

__version__ = "0.1.0"
