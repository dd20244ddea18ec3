"""Transit delay analytics on Spark: derives delays and arrivals from GTFS timetables and vehicle positions."""

from stopclock.session import build_session
from stopclock.sources.feed import Feed

__all__ = ["Feed", "build_session"]
__version__ = "0.1.0"
