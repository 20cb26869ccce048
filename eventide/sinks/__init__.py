"""Writers: routed file outputs, JSON-line buckets, topics, upserts, callbacks."""
