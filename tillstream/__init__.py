"""Batch and streaming analytics for e-commerce events, built on PySpark."""
