"""SQL functions for analysts who query the tables with ``spark.sql``.

They are SQL-bodied functions, which Catalyst inlines into the plan like
any built-in expression, so they cost nothing over the DataFrame form.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession


def register_tax_function(spark: SparkSession, name: str = "apply_tax", rate: str = "0.21") -> str:
    """``name(price)``: price x (1 + rate), exact, rounded half away from zero to 3 places."""
    factor = Decimal(1) + Decimal(rate)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(price DECIMAL(28,9)) RETURNS DECIMAL(28,9) "
        f"RETURN CAST(round(price * {factor}BD, 3) AS DECIMAL(28,9))"
    )
    return name
