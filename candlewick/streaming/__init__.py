"""Restartable Structured Streaming jobs: batch files and vendor rows upserted into
the raw bar table as they land, and the session summary kept current as event
stamps arrive."""
