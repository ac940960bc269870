"""Measure the impact of a dated event on a stock universe and generate alerts from live trades."""

from eventlens.settings import Settings

__all__ = ["Settings"]
