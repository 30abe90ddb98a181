"""Column expressions shared by the sources, models and operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it runs inside the JVM under whole-stage code generation; the only Python
code on executors is the text-key normaliser in ``text``.
"""
