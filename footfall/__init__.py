"""Footfall: traffic, funnel and revenue analytics for a shopping app's event log, on Spark."""

from footfall.session import build_session
from footfall.window import ExtractWindow

__all__ = ["ExtractWindow", "build_session"]
