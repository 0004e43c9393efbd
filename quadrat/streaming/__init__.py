"""Streaming jobs: incremental ingests with checkpointed state."""
