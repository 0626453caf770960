"""Incremental processing of incoming files, with exactly-once semantics across restarts."""
