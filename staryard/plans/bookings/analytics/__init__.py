"""Analytical queries over the booking tables."""
