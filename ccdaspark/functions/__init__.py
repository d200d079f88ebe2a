"""Column-expression helpers: text cleaning, date rules, value parsing and code lookups.

Every helper takes and returns `pyspark.sql.Column` objects built from built-in functions, so they
stay inside whole-stage code generation and never call back into Python per row.
"""
