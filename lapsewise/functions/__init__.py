"""Column expressions. Everything here stays inside the JVM and starts no job."""
