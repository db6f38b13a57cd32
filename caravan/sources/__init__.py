"""Readers for the landed feeds and the raw lake."""

from caravan.sources.tables import read_feed, feed_path
from caravan.sources.lake import lake_scan, price_range_source, stream_feed

__all__ = ["read_feed", "feed_path", "stream_feed"]
