"""Column expressions: manifest records, storage paths, image flags, CSV text."""
