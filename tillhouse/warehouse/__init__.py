"""DataFrame transformations for the warehouse layers: clean tables, star schema and marts."""
