"""Column expressions. All are built-in Spark functions, so no Python runs on the executors."""
