"""Magnetometer recordings: spike detection and summaries by location."""
