"""Corpus jobs over a folder of tables: each reads whole tables and applies one operator.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.benchmark_overlap import benchmark_overlap
from staryard.llm.language_id import identify_languages
from staryard.llm.line_dedup import dedup_lines
from staryard.llm.near_duplicates import near_duplicates
from staryard.llm.packing import pack_sequences
from staryard.llm.piece_encoding import decode_pieces, encode_pieces, little_endian
from staryard.llm.quality import quality_scores
from staryard.llm.secret_scan import secret_spans
from staryard.llm.topk_search import nearest_vectors
from staryard.llm.toxicity import toxicity_scores
from staryard.llm.url_filter import filter_urls

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Host, path and verdict of the site rules.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _labelled(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Documents with a label, as training rows; an id that repeats in the labels has its smallest one."""
    known = labels.groupBy("doc_id").agg(F.min(label).cast("string").alias("label")).where("label is not null")
    return documents.select("doc_id", "text").join(known, "doc_id").select(F.col("doc_id").alias("id"), "text", "label")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fifth."""
    documents = _table(spark, sf_dir, "documents")
    training = documents.where(_fold(5) != 0).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    return identify_languages(documents.select("doc_id", "text"), training).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with its source as the site and the language section below it."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    training = _labelled(documents.where(_fold(5) != 0), labels, "quality")
    return quality_scores(documents, training, "source", "lang").withColumn(
        "held_out", F.coalesce(_fold(5) == 0, F.lit(False)))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = benchmark_overlap(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by plain pattern, and all spans as kind:start:end."""
    found = secret_spans(_table(spark, sf_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The site rule that decides on every page, and its verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def toxicity_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    scores = toxicity_scores(documents, _labelled(documents.where(_fold(4) != 2), labels, "toxic"))
    return scores.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, by inner product of whole-number vectors."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    bad = F.exists(scaled, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, sf_dir, "embeddings").where(~bad).select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("embedding"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), top=5)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    found = dedup_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", F.size("dropped_lines").alias("n_dropped"), "dropped_lines", "repeated_short_lines")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(_table(spark, sf_dir, "documents"), threshold=0.85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_sequences(_table(spark, sf_dir, "documents"), os.path.join(folder, TOKENIZER))


def piece_round_trips(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in SentencePiece ids and back: digests of the ids and of the decoded text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    ids = F.col("ids")
    return encode_pieces(_table(spark, sf_dir, "documents"), model).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(little_endian()(ids), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(model)(ids), 256).alias("decoded_sha256"))
