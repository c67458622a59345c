"""Readers for the raw tables and storage for job outputs."""
