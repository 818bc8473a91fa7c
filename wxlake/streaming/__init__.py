"""Structured Streaming jobs: messages to the table with idempotent batch
commits, restart from a batch log, running partition counts and the landing
folder as a stream of files."""
