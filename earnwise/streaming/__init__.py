"""Structured Streaming jobs that resume from their checkpoints and never count a batch twice."""
