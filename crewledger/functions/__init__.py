"""Column expressions for cleaning values and deriving keys. All of them run inside the JVM."""
