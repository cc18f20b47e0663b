"""Collect, serve and analyse geotagged social-media posts with PySpark."""

__version__ = "0.1.0"
