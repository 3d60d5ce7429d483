"""Checkpointed streaming jobs that update tables incrementally. Each can be stopped at any point and restarted."""
