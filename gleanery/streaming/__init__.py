"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function takes any streaming DataFrame and a target folder, and returns the running query.
Each ``stream_*`` job replays a table from the data directory through it in micro-batches and returns the final table.
No job sets a watermark: duplicate and late rows can arrive days later, and every result must account for them.
"""
