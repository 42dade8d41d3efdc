"""Column-expression helpers: strict JSON access, calendar arithmetic, tweet entities."""
