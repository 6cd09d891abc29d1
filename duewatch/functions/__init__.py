"""Column expressions for text, money, dates, ids, paths and JSON."""
