"""File-stream ingestion into bronze and continuously maintained tables."""
