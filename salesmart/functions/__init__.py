"""Column expressions: cleaning, lenient parsing, validation rules, calendar and labels.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""
