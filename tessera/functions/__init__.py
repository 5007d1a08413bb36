"""Column expressions shared by the operators: tokenising, parsing and validity rules.

Everything here builds ``pyspark.sql.Column`` values from built-in functions, so the work runs in
the JVM inside whole-stage code generation; nothing calls back into Python per row.
"""
