"""Column expressions using Spark built-ins. All are independent of the session time zone."""
