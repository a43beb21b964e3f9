"""Composed analyses and the table-level jobs that run them."""
