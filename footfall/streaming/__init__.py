"""Structured Streaming jobs. Each takes a stream, an output directory and a checkpoint directory."""
