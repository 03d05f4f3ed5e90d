"""Column expressions. They run inside the JVM and give null, not an error, for bad values."""
