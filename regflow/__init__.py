"""regflow: Spark jobs for cancer gene-regulatory-network analytics.

The package turns causal-analysis results, expression matrices, cohort
tables and literature-evidence files into DataFrames, and answers the
network, cohort and literature questions over whole datasets at once.

Layout:

* ``sources``   readers for the raw inputs and writers for stored tables
* ``functions`` column-expression helpers (token lists, cleaning, quoting)
* ``operators`` the DataFrame operators (network, cohort, evidence, literature)
* ``plans``     the model bundle, whole load jobs and one job per query
* ``streaming`` the incremental evidence load
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
