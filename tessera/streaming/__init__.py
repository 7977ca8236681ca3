"""Structured Streaming forms of the jobs.  Each keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off without losing or repeating
input; sinks are either exactly-once file sinks or batch-id-keyed writes that a
replayed micro-batch overwrites with identical content."""
