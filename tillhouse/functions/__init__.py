"""Scalar expressions for data cleaning.

Each helper takes and returns Spark SQL expression strings, for ``selectExpr``, ``where`` or ``spark.sql``. They use
built-in functions only, and give the same result in every time zone and locale, with ANSI mode on or off.
An expression string is sent to the JVM in a single call, so plans that span a dozen tables are still fast to build.
"""
