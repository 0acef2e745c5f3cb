"""Streaming jobs. Each ``start_*`` function returns the running query, which resumes from its checkpoint.

Readings can arrive weeks late and clocks can be off by years, so no job uses a watermark, which would drop
rows depending on micro-batch boundaries. Bounded state, such as one row per turbine, is kept in Spark's
state store. State that grows over time is kept in tables partitioned by day, and each micro-batch reads
only the partitions it affects.
"""
