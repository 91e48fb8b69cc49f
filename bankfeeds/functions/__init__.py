"""Column-level cleansing functions; each returns a Column expression."""
