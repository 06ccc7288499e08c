"""Cumulative case and death counts per county."""
