"""tillroll: a Spark-native analytics engine for store orders.

Nested order feeds are flattened into a validated line-level sales fact with
product, store, category and calendar dimensions; daily sales marts, quality
reports, basket analytics, sketches and streaming ingestion are all built on
top of that fact as plain DataFrame transformations.
"""

__version__ = "0.1.0"
