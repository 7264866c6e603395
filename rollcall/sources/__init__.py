"""Readers for raw tables and files, and storage for derived tables."""
