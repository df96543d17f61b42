"""Operators that take any DataFrame and return a DataFrame or a small fitted state.

Grouping operators drop rows with a null group key.
"""
