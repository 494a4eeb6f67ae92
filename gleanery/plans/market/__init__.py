"""Rental market analyses based on the stored listings and prices."""
