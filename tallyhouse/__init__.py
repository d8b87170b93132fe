"""tallyhouse: point-of-sale analytics on Apache Spark.

Reports, balances and record-keeping jobs for a grocery chain's till and
back-office data, written as DataFrame transformations over Parquet tables
and Structured Streaming queries.  Sub-packages:

- ``sources``   table schemas, scans, schema evolution, snapshots, key checks
- ``functions`` column expressions shared by the operators (dates, numbers,
                text, JSON request bodies, distributed numbering)
- ``operators`` DataFrame-to-DataFrame business operators
- ``plans``     jobs of ``(spark, root)`` that read the tables and run an operator
- ``streaming`` live versions of the daily sales and stock-alert jobs
"""

__version__ = "0.1.0"
