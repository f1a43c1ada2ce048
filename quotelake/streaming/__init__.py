"""Structured Streaming jobs: quote ingest, change inference with state, the warehouse feed and
one-minute bars.  Each resumes from its checkpoint; file sinks are idempotent per batch id."""
