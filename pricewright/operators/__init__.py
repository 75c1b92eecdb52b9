"""Reusable DataFrame transformations and the models that are fitted on DataFrames."""
