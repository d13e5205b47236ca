"""Collect, store and analyse intraday option-chain snapshots with Apache Spark."""

__version__ = "0.1.0"
