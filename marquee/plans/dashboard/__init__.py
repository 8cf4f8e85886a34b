"""Data quality and insight tables for the dashboard."""
