"""Cleaning, sales reporting and profiling for a retail order export."""
