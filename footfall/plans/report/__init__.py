"""Measures, layout and publishing jobs for the daily traffic report."""
