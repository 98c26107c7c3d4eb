"""comanda: a restaurant sales warehouse on Spark.

The package loads the operational tables of a restaurant ordering platform
(restaurants, menus, products, reservations and orders), cleans and validates
them, builds a star schema, and reports sales by month, day, hour, product,
restaurant and user, as DataFrames, catalog views or exported files.

Layout:

* ``functions`` - column expressions (text parsing, repeatable random draws).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, star,
  reports, integrity rules, generation, order versions, forecasting).
* ``sources`` - reading and writing: Parquet extracts, CSV staging, the
  session catalog, JDBC databases, report exports.
* ``plans`` - whole jobs: warehouse builds, nightly refresh, validated build,
  incremental merge, store reloads, and one ``(spark, source_dir)`` entry
  point per job in ``plans.jobs``.
* ``streaming`` - Structured Streaming jobs over the order change feed.
"""

__version__ = "0.1.0"
