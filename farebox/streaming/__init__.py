"""Trip topic: publishing, decoding and event-time window aggregations."""
