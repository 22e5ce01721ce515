"""Structured Streaming jobs: hourly means as hours close, and nowcasts per newly closed hour."""
