"""Sales KPIs and dashboard datasets."""
