"""Column expressions built from native Spark functions. They do not read data or trigger jobs."""
