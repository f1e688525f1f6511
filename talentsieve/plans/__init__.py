"""Composed jobs: each reads the tables it needs and returns (or writes) its result."""
