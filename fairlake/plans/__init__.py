"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A job that stores tables or models also takes the lake to keep them in. Without one it uses a new
scratch lake in the shared folder.

Beside a module of jobs, ``<module>_sql`` states the same results in plain DuckDB SQL, which the
tests compare them with.
"""
