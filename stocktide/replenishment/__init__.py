"""Compute reorder points and purchase proposals from daily demand, lead times and stock counts."""
