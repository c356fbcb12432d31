"""Readers for the service's tables and raw text files, and ingest jobs."""
