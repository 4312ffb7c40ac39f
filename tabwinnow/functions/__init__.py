"""Spark SQL expression builders.

These take and return SQL strings rather than ``Column`` objects. Every ``Column`` operation costs several
JVM calls, which adds up to seconds on a table with hundreds of features.
"""
