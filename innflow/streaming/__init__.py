"""The offer cleaning and running reports as Structured Streaming queries."""
