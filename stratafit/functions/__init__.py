"""Column expressions for numbers, dates, text and CSV fields, all evaluated in the JVM."""
