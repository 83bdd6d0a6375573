"""Structured Streaming jobs: sources are watched folders or broker subscriptions,
work is done per micro-batch with the same operators as the batch jobs, and
sinks are replay-safe so a restart from the checkpoint neither loses nor
repeats output."""
