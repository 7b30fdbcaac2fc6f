"""Column expressions that run in the JVM, independent of the session time zone and ANSI mode.

String arguments are column names or SQL expressions.
"""
