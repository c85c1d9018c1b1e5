"""Drop most rows that a join would drop anyway, before their wide columns are shuffled.

The wanted keys are kept as one bit each in a bitmap of fixed size, which is
small enough to send to every task whatever the size of the tables. Rows whose
bit is not set cannot match. With very many keys most bits are set: then fewer
rows are dropped, and the join does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
_PER_ROW = 32768  # bits that Spark keeps in one binary value


def likely_members(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` (a well-mixed long) may be in the first column of ``wanted``: all that are, and few others.

    A NULL is never wanted.
    """
    return _with_bit(rows, column, wanted, "inner").where("_bit").drop("_bit")


def sure_strangers(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``likely_members`` leaves out."""
    return _with_bit(rows, column, wanted, "left").where("_bit is null or not _bit").drop("_bit")


def _with_bit(rows: DataFrame, column: str, wanted: DataFrame, join: str) -> DataFrame:
    """``rows`` with the bit of their ``column`` in the bitmap of ``wanted``."""
    place = F.pmod(F.col(wanted.columns[0]), F.lit(BITS))
    bits = wanted.select(place.alias("_place")).where("_place is not null").groupBy((F.col("_place") / _PER_ROW).cast("int").alias("_part")).agg(
        F.bitmap_construct_agg(F.col("_place") % _PER_ROW).alias("_bits"))
    place = F.pmod(F.col(column), F.lit(BITS))
    octet = F.conv(F.hex(F.substring("_bits", (place % _PER_ROW / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = rows.join(F.broadcast(bits), (place / _PER_ROW).cast("int") == F.col("_part"), join)
    bit = F.pow(F.lit(2), place % 8).cast("int")
    return known.withColumn("_bit", octet.bitwiseAND(bit) > 0).drop("_part", "_bits")
