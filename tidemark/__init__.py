"""tidemark: ingestion, cleaning, upsert, layout and streaming jobs on Spark.

Every operator is a plain function over Spark DataFrames or Columns, so the
work is planned by Catalyst and runs on the cluster; nothing is collected to
the driver except small, bounded results such as schema-derived settings.

Subpackages:

* ``sources``   readers and writers: CSV modes, JSON, Parquet, JDBC, tables.
* ``functions`` column expressions: time, text, nested data, vote histograms.
* ``operators`` DataFrame operators: quality, aggregates, sorts, upserts,
  partitioning, file layout and snapshots.
* ``streaming`` the bronze/silver/gold message pipeline and its Lambda form.
* ``plans``     named end-to-end jobs over the project's tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
