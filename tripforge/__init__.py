"""Spark pipelines that turn dirty ride-share trip feeds into clean, validated tables."""

__version__ = "0.1.0"
