"""Named queries. Each takes ``(spark, tables_root)``, reads the tables it needs below
``tables_root`` and returns a DataFrame; nothing is collected.

Reference SQL kept beside a query (``*_SQL`` constants) states the same result in
DuckDB's dialect over views named after the tables; the tests run both and compare.
"""
