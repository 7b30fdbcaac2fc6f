"""Table I/O: file readers, line parsers, versioned tables and SQL views."""
