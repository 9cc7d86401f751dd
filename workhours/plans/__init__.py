"""Composed plans: the layered models and the reports built on them."""
