"""Row-level expressions used to build the operators.

Most take and return ``Column`` objects. Expressions generated for every field of a schema take and return
Spark SQL strings instead, which need one JVM call rather than thousands.
"""
