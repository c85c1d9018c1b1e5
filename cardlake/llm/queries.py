"""Each operator applied to a folder of tables: (spark, folder) -> DataFrame, one row per document unless said."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import exact_dedup, language, language_model, mixing, nearest, packing, passages, quality, shingle_copies, simhash, token_counts
from cardlake.llm.text import held_out, read
from cardlake.sources.scratch import stored


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 3, 1, 2 in turn.

    The mix is half as large again as the corpus and takes no document more
    than twice.
    """
    sizes, plan = mixing.mix(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    taken = F.round(F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixing.take(sizes, plan).select("doc_id", "size", "source_size", "target", taken, "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from the labelled documents that are not held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4).alias("held_out"))
    model = language.learn(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language.identify(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and which of each group stays."""
    return exact_dedup.exact_copies(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash over three-word shingles, and groups of documents linked by at most two differing bits."""
    found = simhash.near_copies(read(spark, folder, "documents"), size=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece: where each part of each tokenised document lies in sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), size=4096, end=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is to be labelled good; learned from labelled documents that are not held out.

    Of several labels for one document the lowest counts.
    """
    documents = read(spark, folder, "documents").select("doc_id", held_out("doc_id", 4).alias("held_out"), quality.text_statistics("text").alias("statistics"))
    measured = stored(documents, "statistics")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    trees = quality.learn(measured.where("not held_out").join(labels, "doc_id"))
    scored = measured.select("doc_id", "held_out", quality.judge(spark, "statistics", trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than 1,024 tokens."""
    documents = read(spark, folder, "documents")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_counts.count_tokens("text", tokenizer_file("byte_bpe_50k.json"), budget=1024).alias("found"))
    return counted.select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > 1024).alias("over_limit"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    codes = nearest.index(read(spark, folder, "embeddings"))
    return nearest.search(codes, codes.where("id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each text repeat a passage of 20 words from earlier on, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = documents.select("doc_id", passages.without_repeats(documents, size=20).alias("found"))
    return cleaned.select("doc_id", "found.n_words", "found.n_removed", F.sha2("found.kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each text; it learns from the documents that are not held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 7).alias("held_out"))
    model = language_model.learn(documents.where("not held_out"))
    scored = documents.select("doc_id", "held_out", language_model.likelihood("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.*")


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing at least 85 % of their five-word shingles, and which of each group stays."""
    return shingle_copies.near_copies(read(spark, folder, "documents"), size=5, percent=85)
