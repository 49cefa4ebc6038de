"""Column expressions shared by sources and operators. All of them run inside the JVM."""
