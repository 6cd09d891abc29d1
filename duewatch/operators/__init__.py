"""DataFrame transformations. Names and IDs are matched only within a company."""
