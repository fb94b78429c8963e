"""Column expressions. All run inside the JVM and return the same results with ANSI mode on or off."""
