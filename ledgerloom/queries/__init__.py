"""Built-in queries, each a function that takes (spark, path) and returns a DataFrame.

`path` is a warehouse or a directory of raw extracts. Amounts are computed as decimals and returned as
doubles. If a query has a SQL equivalent, it is stored in sql/ under the query's name.
"""
