"""Hashtag trend analytics over archives and streams of short posts, built on PySpark."""

__version__ = "0.1.0"
