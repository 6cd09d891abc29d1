"""Input sources: landed tables, a paginated API and file systems."""
