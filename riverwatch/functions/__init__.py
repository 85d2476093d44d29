"""Column expressions shared by the jobs (JVM-side, no Python UDFs)."""
