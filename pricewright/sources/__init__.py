"""Readers and writers for tables, CSV files, image folders, outputs, caches and scratch space."""
