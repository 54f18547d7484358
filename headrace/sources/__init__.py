"""Connectors for SQL databases, REST APIs and file storage buckets."""
