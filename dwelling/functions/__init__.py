"""Column expressions: text parsing, numbers, hashing and statistics.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation and works on batch and streaming frames.
"""
