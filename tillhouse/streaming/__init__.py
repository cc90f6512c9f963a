"""Structured Streaming jobs that update warehouse tables as extract files arrive.

Late data is always accepted, so there are no watermarks, and state is kept in RocksDB or in warehouse tables. Every job
resumes from its checkpoint with exactly-once semantics.
"""
