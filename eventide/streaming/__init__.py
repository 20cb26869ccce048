"""Structured Streaming forms of the jobs: stateful processors and a runner
that replays a table as a file stream to completion."""
