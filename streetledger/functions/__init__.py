"""Column expressions for text, dates, coordinates, ordering and type parsing."""
