"""Column expressions shared by the operators.

Every function returns a ``Column`` built from Spark's built-in functions, so it runs
inside whole-stage code generation and behaves the same with ANSI mode on or off
(divisions, casts and date parsing use the ``try_`` forms).
"""
