"""Reports kept current by Structured Streaming while the tables arrive as file streams."""
