"""Structured Streaming jobs that reuse the batch operators: snapshot ingest and the live ranking,
the ingest rate, the outbox relay and status change detection."""
