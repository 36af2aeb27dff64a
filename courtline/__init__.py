"""courtline: turn basketball tables published in web pages into typed, deduplicated
analysis tables with Spark.

The package is organised by layer:

* ``functions``  column expressions (money text, per-game rates, name folding, seasons);
* ``operators``  DataFrame-to-DataFrame building blocks (keep-first, newest-per-key,
  skew-safe row numbering, relabeling, joins, sorts);
* ``sources``    readers and writers (stored pages, staged files, CSV, Parquet, typed tables);
* ``plans``      the jobs a data team runs (season summary, player fact, audits, loads ...);
* ``streaming``  Structured Streaming versions of the incremental jobs.

Every job is a plain function of a ``SparkSession`` and a folder of input tables and
returns a DataFrame; nothing is collected to the driver except small metadata such as
the list of loads or a handful of model coefficients.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
