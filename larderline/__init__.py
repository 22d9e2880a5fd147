"""Spark jobs for grocery-sector data: retail and price statistics, recall notices and reports."""

__version__ = "0.1.0"
