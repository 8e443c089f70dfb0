"""DataFrame transformations for cleaning, lookups, reshaping, ranking, reporting and validation."""
