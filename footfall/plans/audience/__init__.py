"""Audience analytics: active devices, installs, retention, repeat buyers and households.

Windows here run over one row per device and day, so even a bot's partition size is bounded by the
number of days.
"""
