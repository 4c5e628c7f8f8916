"""martlet: star-schema business analytics on Apache Spark.

The package builds calendar, dimension and fact tables with validated keys
and types, computes sales, activity and support KPIs, counts data-quality
violations, and exports tables and views, all as DataFrame plans that Spark
partitions and optimises.

Layout:

* ``functions`` - column expressions: calendar keys, exact decimal rounding,
  text normalisation.
* ``sources`` - readers and writers: Parquet folders, catalog tables and
  views, CSV/Parquet export, JDBC.
* ``operators`` - DataFrame-to-DataFrame building blocks (KPIs, checks,
  loaders, baskets, sessions, sketches).
* ``plans`` - end-to-end jobs that read a folder of tables and return a
  result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
