"""ML models trained on warehouse data. Models with a cutoff train only on data before it."""
