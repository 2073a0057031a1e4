"""Retail analytics on Spark.

The package turns a wide retail export (one row per basket line, carrying
customer, product and store snapshots), CRM customer snapshots and a product
catalog into trend reports, customer and product features, churn, demand and
value models, customer segments and promotion tiers.

Layout:

- ``sources``: declared schemas, table readers and writers.
- ``functions``: column expressions shared by the jobs (date parsing, sales,
  safe statistics, seeded hashes).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs of ``(spark, data_dir)`` that read the tables, compose the
  operators and write their reports.
- ``streaming``: Structured Streaming versions of ingestion and running totals.
"""

__version__ = "0.1.0"
