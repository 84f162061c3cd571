"""Column expressions: pure functions from Columns to Columns.

They build Catalyst expressions only (no Python UDFs), so they stay inside
whole-stage code generation wherever they are used.
"""
