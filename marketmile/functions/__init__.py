"""Column expressions. None of them starts a job or leaves the JVM."""
