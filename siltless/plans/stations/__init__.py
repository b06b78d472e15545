"""Bike-share station feeds: ingestion, feed health and availability analysis."""
