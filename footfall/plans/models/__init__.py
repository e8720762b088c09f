"""Propensity, segmentation, recommendation, division and forecasting models trained on the log."""
