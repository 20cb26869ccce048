"""eventide: event-stream analytics written as Spark DataFrame jobs.

Clickstream windows, late-data handling, per-sensor running statistics,
payment reconciliation, control-stream rules and word counts, expressed as
plain functions from DataFrame to DataFrame so that Catalyst plans them and
the same code serves batch tables and, where Spark allows, Structured
Streaming.
"""

__version__ = "0.1.0"
