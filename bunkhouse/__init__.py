"""Bunkhouse: load, validate, report on and export room and student data with Spark."""

__version__ = "0.1.0"
