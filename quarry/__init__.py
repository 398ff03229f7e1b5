"""quarry: Spark jobs that turn messy scientific and tabular data into clean tables and answers.

Sub-packages:

* ``sources``   readers and writers (XML records, delimited text, log files, JDBC).
* ``functions`` column expressions (``Column -> Column``) used by the jobs.
* ``operators`` generic table operators (latest version per key, upsert, child tables,
  generated keys, profiling, trapezoid integration).
* ``plans``     the domain jobs: citations, variant annotations, survey and recall loads,
  timing logs and numeric integration.
* ``streaming`` incremental versions of the loads built on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
