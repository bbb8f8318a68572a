"""Row-wise functions implemented as Spark SQL expressions so that they run in the JVM.

The helpers take and return SQL expression strings, usable in ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. Building a long expression therefore takes one JVM call instead of one per operator.
"""
