"""Scalar expressions built as Spark SQL strings for ``selectExpr`` and ``F.expr``.

Preparing a wide table takes hundreds of small expressions. SQL strings reach the JVM in one Py4J
call, whereas each ``Column`` operator would take several.
"""
