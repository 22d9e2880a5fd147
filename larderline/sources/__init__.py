"""Readers and parsers for the raw inputs: CSV responses, JSON notices, web pages and PDF files."""
