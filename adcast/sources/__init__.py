"""Readers with fixed schemas, ingestion with validation, and writers for tables and submissions."""
