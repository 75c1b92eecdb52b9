"""Operators that turn parsed text into terms, term weights and dense vectors."""
