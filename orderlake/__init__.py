"""orderlake: a Spark-native sales pipeline.

Messy sales exports land as feed tables; orderlake types and cleans them,
checks their keys, publishes a product dimension and an order-line fact, and
answers business questions over them. Every job is a composition of Spark
DataFrame operations, so Catalyst plans it and the cluster runs it.

Packages:

* ``orderlake.functions`` -- Column-level rules (typing, blanks, dates,
  business days, prices, category rules, completeness).
* ``orderlake.operators`` -- DataFrame-level building blocks (de-duplication,
  top-k per group, key checks, profiles, basket mining, sketches).
* ``orderlake.sources`` -- feed and CSV readers, the header contract and the
  table store that replaces tables whole.
* ``orderlake.plans`` -- the pipeline stages and the reports built on them.
* ``orderlake.streaming`` -- Structured Streaming versions of the ingest,
  upsert and running aggregates.
"""

__version__ = "0.1.0"
