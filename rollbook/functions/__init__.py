"""Column expressions and SQL fragments. Everything here runs inside the JVM."""
