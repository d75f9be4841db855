"""Structured Streaming jobs: validating target rows and delivered files as
they arrive, with progress checkpointed so a restart neither loses nor
repeats output."""
