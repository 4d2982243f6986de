"""Column expressions. Every function maps columns to a column and is evaluated in the JVM."""
