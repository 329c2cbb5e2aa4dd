"""Models trained on the source tables and evaluated on held-out data."""
