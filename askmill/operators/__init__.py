"""Reusable DataFrame transformations. Each keeps partitions balanced under key skew."""
