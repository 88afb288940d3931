"""Structured Streaming jobs: word counters, interval counts, running
aggregates, deduplication, event-time windows and frequent-word summaries.

Sinks are replay-safe: each micro-batch writes under its batch id and a
replayed batch replaces its own earlier write, so restarting from the
checkpoint neither loses nor repeats work.
"""
