"""Tests for the pricewright library."""
