"""Structured Streaming jobs (``jobs``) and idempotent micro-batch sinks (``sinks``)."""
