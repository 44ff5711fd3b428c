"""Column-level helpers built from Spark built-ins only (no Python UDFs)."""
