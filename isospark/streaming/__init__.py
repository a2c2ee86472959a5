"""Structured Streaming jobs over delivered lines.

Every job reads delivered lines from a file source, drops replayed
deliveries by row_id, keeps its progress in a checkpoint folder and writes
with exactly-once semantics, so a stopped job restarts without lost or
doubled rows.
"""
