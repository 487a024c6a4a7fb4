"""Table definitions, source readers and the table store."""
