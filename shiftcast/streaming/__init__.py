"""Structured Streaming jobs that keep the clean readings, their increments and block volumes
current as reading files arrive. Each ends equal to its batch twin once all input has arrived."""
