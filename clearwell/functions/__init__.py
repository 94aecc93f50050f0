"""Column functions. All but one run in the JVM, and none depends on the session time zone."""
