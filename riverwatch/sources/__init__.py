"""Readers of the gauge tables and of GeoJSON map features."""

from riverwatch.sources.tables import Tables

__all__ = ["Tables"]
