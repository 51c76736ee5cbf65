"""Report plans: pure DataFrame -> DataFrame functions, with reference SQL beside them.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the
tables registered as views under their own names; the tests compare the
two.
"""
