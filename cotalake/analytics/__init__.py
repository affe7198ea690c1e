"""Analytical queries over the fund history and listings, as DataFrame transformations."""
