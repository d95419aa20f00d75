"""corvina: Spark-native jobs for an income model, a cluster-configuration
advisor and a star-schema benchmark workload.

Subpackages:

- ``sources``   readers and writers (Parquet tables, census comma files, the
                decimal-comma results sheet, partitioned fact writes)
- ``functions`` column expressions shared by several jobs
- ``operators`` reusable DataFrame operators (unpivot, indicator columns,
                frequency index, interval lookup join, rule checks)
- ``plans``     the jobs themselves, one function per report or table
- ``streaming`` Structured Streaming variants of the advisor, the run summary
                and the census scorer
"""

__version__ = "0.1.0"
