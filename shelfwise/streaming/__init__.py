"""Structured Streaming jobs. Each reads a table as a file stream, checkpoints its progress,
and writes to a sink chosen by the caller; a restart resumes from the checkpoint without
publishing or counting anything twice."""
