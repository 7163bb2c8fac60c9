"""Column expressions for amounts, dates, text and JSON. All run in the JVM and support batch and streaming."""
