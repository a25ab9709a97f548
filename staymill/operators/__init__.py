"""Reusable DataFrame operators: parsing, cleaning, merging and skew-resistant joins."""
