"""Streaming jobs that incrementally update warehouse tables as files arrive in the raw tables.

Platforms revise metrics and deliver rows weeks late, so no stream uses a watermark, which would drop
that data. State is kept in warehouse tables instead of Spark's state store, and each micro-batch rewrites
only the affected partitions. A stream resumes from its checkpoint in the warehouse, so a table and its
checkpoint must be managed together.
"""
