"""Retail pricing engine on Spark: store clusters, KVI scores, inventory flags and prices."""

__version__ = "0.1.0"
