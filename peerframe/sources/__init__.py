"""Landed vendor feeds: reading them with declared schemas and merging pulls into current tables."""

from peerframe.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
