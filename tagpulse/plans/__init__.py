"""Named queries. Each takes ``(spark, data_dir)``, reads tables from that directory and returns a DataFrame.

Where a result can be specified exactly, a ``*_SQL`` constant next to the query provides a reference
implementation in plain DuckDB SQL. The tests compare the two; the library itself never runs that SQL.
"""
