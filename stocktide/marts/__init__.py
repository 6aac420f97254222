"""Data marts for the replenishment dashboard."""
