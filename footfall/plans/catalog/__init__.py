"""Merchandising: which items are viewed, bought and bought together."""
