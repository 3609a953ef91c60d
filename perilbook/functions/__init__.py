"""Column expressions.

All use built-in Spark functions, return null for unparseable input even in ANSI mode, and
are independent of the session time zone.
"""
