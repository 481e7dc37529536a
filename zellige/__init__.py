"""Zellige uses Spark to transform raw property listings into a validated star schema."""

__version__ = "0.1.0"
