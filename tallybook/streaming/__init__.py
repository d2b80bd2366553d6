"""Structured Streaming jobs that resume from their checkpoints on restart."""
