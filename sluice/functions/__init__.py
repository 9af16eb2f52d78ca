"""Column → Column helpers built only from Spark's built-in expressions.

They stay inside whole-stage code generation and never call Python per row.
"""
