"""Column expressions shared by the operators.

Everything here builds Spark ``Column`` expressions that run inside the JVM
and whole-stage code generation.  The one exception is HTML entity
unescaping, which is an Arrow-batched pandas UDF (see ``html``).
"""
