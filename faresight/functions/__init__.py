"""Column expressions shared by the operators.

Helpers that reference an operand more than once take it as a SQL string, usually a column name.
Parsing an expression takes one JVM call, whereas the ``Column`` API takes a dozen per operator.
"""
