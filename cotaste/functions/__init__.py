"""Row-level expressions, all evaluated inside the JVM."""
