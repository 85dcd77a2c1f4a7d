"""Column-level helpers: exact money arithmetic, global ranking, reference-SQL text."""
