"""Column expressions: per-cycle measures, alert rules and text parsers.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""
