"""Column expressions shared by the batch and streaming operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""
