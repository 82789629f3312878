"""Streaming and incremental jobs: landed files read once each, state kept in checkpoints."""
