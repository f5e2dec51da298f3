"""Column expressions that are independent of the session time zone and tolerate dirty data.

Long expressions are written in Spark SQL, which takes one JVM call instead of one per operator.
Functions with a `_sql` suffix take and return SQL expression strings.
"""
