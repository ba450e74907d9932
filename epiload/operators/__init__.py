"""DataFrame operators: dimensions, key lookups, integrity checks and the warehouse store."""
