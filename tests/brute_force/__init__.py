"""Brute-force, pure-Python reference implementations of jobs that cannot be expressed in SQL.

They share no code with the jobs under test. Each takes the input tables as lists of dicts and
yields the expected rows as dicts.
"""
