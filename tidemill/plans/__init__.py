"""Ready-made queries over the platform's tables. Each is a function of a session and the folder of tables.

They bind the operators to table names, periods and thresholds. Beside each module stands a ``_sql`` module that states
the same results in plain DuckDB SQL, written without regard for scale; the tests compare the two.
"""
