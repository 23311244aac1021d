"""Column expressions, evaluated in the JVM.

Helpers that are applied to many columns take a column name and build a single SQL expression:
each operation on a ``Column`` object is a round trip to the JVM, and hundreds of them add up to seconds.
"""
