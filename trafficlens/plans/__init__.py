"""Reports over stored tables: each function takes a session and the folder
holding the tables, reads what it needs and returns the report DataFrame.

Modules also carry DuckDB SQL that states the same result independently; the
test-suite runs both and compares them.
"""
