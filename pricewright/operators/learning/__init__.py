"""Fitting, saving and applying price models."""
