"""The cleaning jobs over order files as they arrive (Structured Streaming)."""
