"""Table schemas and readers, sheet and snapshot files, output locations."""
