"""parcelsight: order and delivery analytics on Spark.

The library cleans raw order lines, courier delivery records and ratings,
normalises the ingredient lists stored as text, and answers operational
questions (volumes, courier performance, ingredient usage, revenue) as lazy
DataFrame plans built from Spark built-ins.

Layout:

* ``sources``   - declared schemas, table readers and table writers
* ``functions`` - column expressions (sentinels, id lists, time fields, exact rounding)
* ``operators`` - cleaning jobs, ingredient bags, incremental merges
* ``plans``     - the analyses, each a function of DataFrames plus a job of (spark, base_dir)
* ``streaming`` - Structured Streaming versions of the cleaning and rollup jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
