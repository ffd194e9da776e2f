"""weatherlake: weather observations cleaned, stored and reported with Spark.

Batch jobs and Structured Streaming share the same DataFrame transforms:
``functions`` holds column expressions, ``operators`` the lookups, shapes,
aggregates and selections, ``sources`` the readers and writers of the lake,
topics and document tables, ``plans`` the end-to-end jobs and ``streaming``
the continuous queries.
"""
