"""Column expressions for cleaning and parsing text, numbers and timestamps. All run in the JVM."""
