"""Structured Streaming jobs. Each reads a table folder as a file stream with an explicit
schema, keeps its progress in a checkpoint, and writes micro-batch results to a keyed table
that survives restarts and replays (see :mod:`estuary.streaming.keyed_table`)."""
