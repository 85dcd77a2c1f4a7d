"""Declared schemas and readers of the shop tables."""
