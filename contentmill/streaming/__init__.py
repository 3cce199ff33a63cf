"""Jobs that run continuously over arriving files (Structured Streaming)."""
