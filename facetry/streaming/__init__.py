"""Structured Streaming upkeep of a release as submissions arrive."""

__all__ = []
