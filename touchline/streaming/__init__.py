"""Structured Streaming jobs over result deliveries and the price feed."""
