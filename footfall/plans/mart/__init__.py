"""Transforms the raw event log into the event-level mart that all report metrics are defined on."""
