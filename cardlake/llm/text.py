"""What the operators share: how a text is cut into words, and which rows are held out of learning."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space is the space and the control characters from tab to carriage return;
# everything between is a word. bytes.split() cuts UTF-8 text in the same way.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def slices(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same values in smaller batches, so that a worker holds the results of a few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def utf8(text: str) -> Column:
    """The bytes of a text column; NULL counts as an empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def held_out(key: str, divisor: int) -> Column:
    """One row in ``divisor`` is kept for testing, chosen by its id's checksum; a NULL id never is."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor == 2, F.lit(False))


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write each byte as one printable letter: printable bytes as
    themselves, the others as the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def byte_letters(text: str) -> str:
    """A text as the vocabulary of a byte-level tokenizer spells it."""
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)
