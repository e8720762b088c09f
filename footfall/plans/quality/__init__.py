"""Data quality checks for tagging gaps, bots, outages and dashboard discrepancies."""
