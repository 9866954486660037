"""Column expressions for keys, strict text and JSON casting, CSV parsing, scoring and time handling."""
