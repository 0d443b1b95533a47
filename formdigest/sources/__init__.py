"""Readers for the raw tables and the parsed answer documents."""
