"""Ingest, parse and prepare product data from delivered files and raw catalog text."""
