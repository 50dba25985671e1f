"""Structured Streaming jobs: first-seen filters, landing, staging loads and refreshes."""
