"""Spark engine for weekly work-hour exports: staging, cleaning, scoring and reporting."""

__version__ = "0.1.0"
