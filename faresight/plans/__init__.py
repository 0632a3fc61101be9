"""Complete jobs, each a function of a session and the folder that holds the input tables.

Beside each module of jobs, a ``*_sql`` module states the same results in plain DuckDB SQL. The
statements are a second, independent definition that the tests hold the jobs to.
"""
