"""Spark ETL and listening analytics for a music service, from raw JSON feeds to a star schema."""

__version__ = "0.1.0"
