"""Column expressions that use only built-in Spark functions and run in the JVM.

A `str` argument is a column name or an SQL expression. Long formulas are written as SQL strings
so that they take a single Py4J call instead of one per operator.
"""
