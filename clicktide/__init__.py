"""Clicktide: batch and streaming analytics over user-activity events, built on PySpark."""

__version__ = "0.1.0"
