"""Operators that turn image links and photo files into one embedding per product."""
