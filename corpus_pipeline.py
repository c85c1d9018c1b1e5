"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame: the documents
that remain, with the columns they came with, or at the end the packed pieces.
``run`` writes what a stage returns before the next one reads it, so an
executor lost in one stage never repeats another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import exact_dedup, language, mixing, packing, simhash
from cardlake.llm.queries import tokenizer_file
from cardlake.llm.text import SPACE, held_out, read
from cardlake.sources.scratch import stored


def _numbered(docs: DataFrame) -> DataFrame:
    """Every document in a column ``doc``, so that no column of it can clash with others, beside ``row``.

    ``row`` tells rows apart that share an id. It orders them by id; those without one come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("number"))
    return stored(docs.select(F.struct("*").alias("doc"), row.alias("row")), "numbered")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose row number is not in ``gone``."""
    gone = stored(gone.toDF("number"), "gone")
    return rows.join(gone, F.col("row.number") == F.col("number"), "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: NULL texts and texts without a letter."""
    model = language.learn(docs.where(~held_out("doc_id", 4)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(spark, "text", model)["language"] != language.UNKNOWN)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest doc_id; those without an id come last."""
    rows = _numbered(docs)
    found = exact_dedup.exact_copies(rows.select("row", "doc.text"), key="row")
    return _without(rows, found.where("not kept").select("row.number"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest doc_id; those without an id come last."""
    rows = _numbered(docs)
    found = simhash.near_copies(rows.select("row", "doc.text"), key="row", size=3, radius=2)
    return _without(rows, found.where("row.number <> component_id.number").select("row.number"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document that the mix takes in part is taken whole if that part is at
    least half of it. Documents are told apart by id and text, so that those
    without an id, or with the same one, are not all taken or left together.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("name"), "source", "text", F.struct("*").alias("doc"))
    _, plan = mixing.mix(rows.drop("doc"), weights=(3, 1, 2), share=1.5, repeats=2, key="name")
    taken = mixing.take(rows.drop("text"), plan, key="name")
    times = F.array_repeat(F.lit(0), F.floor(F.col("copies") + 0.5).cast("int"))
    return taken.select("doc", F.explode(times)).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=4096, end=2)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
