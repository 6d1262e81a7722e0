"""Sources: the typed detail tables and the raw delivered feed files."""
