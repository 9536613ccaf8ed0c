"""Row-level and aggregate expressions, all evaluated inside the JVM."""
