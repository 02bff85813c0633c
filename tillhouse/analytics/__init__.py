"""Analyses of customers, products, baskets and revenue over time."""
