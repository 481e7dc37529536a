"""Listing pipelines built from the operators: staging, cleaning, loading, validation and reporting."""
