"""Business rules as column expressions. All use only built-in functions and run in the JVM."""
