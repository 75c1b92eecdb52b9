"""Operators that turn logged or new predictions into scores, blends and price files."""
