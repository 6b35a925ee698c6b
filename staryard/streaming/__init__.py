"""Keeping facts current from a continuous feed with Structured Streaming."""
