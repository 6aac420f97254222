"""Market basket analysis: find products that are bought together and should be stocked together."""
