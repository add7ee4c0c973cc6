"""Each corpus operator applied to a folder of tables, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import context_trees, decontamination, language, main_text, mixing, near_duplicates as duplicates
from trafficlens.llm import nearest, quality, repeated_spans, token_files, toxicity, vector_codes
from trafficlens.session import stage

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in a document, with the document's id."""
    items = decontamination.split_items(table(spark, tables_dir, "benchmark"))
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), items)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return (main_text.extract_pages(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document keeps once spans of earlier documents are removed."""
    return (repeated_spans.remove_repeated_spans(table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one fold of seven is held out of the counts."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return (context_trees.score_texts(docs, context_trees.fit_corpus(docs.where(fold(7) != 2)))
            .withColumn("held_out", fold(7) == 2))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return duplicates.near_duplicate_components(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out of training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").where(fold(3) != 1))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold of four is held out of training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(fold(4) != 2))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages"))


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list where each one's ids stand in them."""
    return token_files.encode_to_files(table(spark, tables_dir, "documents"), tokenizer_path(), END_ID)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights: words taken of every document."""
    _, documents = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fold of three is held out of training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels").where(fold(3) != 1))
    return (quality.score_quality(docs, model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors in hexadecimal, with the errors summed by label and a digest of the codebooks."""
    coded, codebooks = vector_codes.encode_vectors(table(spark, tables_dir, "embeddings"))
    coded = stage(coded, spark, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
