"""Structured Streaming jobs: checkpointed, restartable, exactly-once table updates."""
