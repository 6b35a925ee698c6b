"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return documents with their
columns; the last returns the pieces of the training sequences.

Columns that a stage doesn't use come through unchanged, whatever their names. A document with a
NULL id is judged like any other. Where an id repeats, each row is judged by its own text.
An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.benchmark_overlap import benchmark_overlap
from staryard.llm.language_id import UNKNOWN, identify_languages
from staryard.llm.line_dedup import dedup_lines
from staryard.llm.near_duplicates import near_duplicates
from staryard.llm.packing import pack_sequences
from staryard.llm.queries import TOKENIZER
from staryard.llm.scratch import staged

# Words of a benchmark passage, and what a word is: a run of ASCII letters, digits and anything outside ASCII.
PASSAGE_WORDS = 10
WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"


# Columns that stages work on; the others are out of their sight.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hide the names of other columns from a stage, so that none meets a name the stage uses itself."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str, **options: object) -> DataFrame:
        hidden = docs.toDF(*[name if name in DOCUMENT else f"other_column_{k}" for k, name in enumerate(docs.columns)])
        return stage(spark, hidden, sf_dir, **options).toDF(*docs.columns)
    return run_stage


def _same_document() -> Column:
    """Joins documents with decisions on them: same id and same text."""
    return F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_hash"))


def _keys(found: DataFrame) -> DataFrame:
    return found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Predict languages, learning from the documents that name theirs, and fill in missing ones.

    Documents without text or letters are in no language and go. If ``languages`` is given, so do
    those predicted to be in another one. Without any named language nothing can be predicted:
    all documents with letters stay.
    """
    training = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    found = identify_languages(docs, training).where(F.col("text").rlike(r"\p{L}"))
    if languages is not None:
        found = found.where(F.col("lang_pred").isin(UNKNOWN, *languages))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(*docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    shorter = dedup_lines(docs).where((F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        shorter = shorter.withColumn("n_chars", changed)
    return shorter.select(*docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (similarity 0.8 or more)."""
    found = staged(near_duplicates(docs, threshold=0.8), "groups")
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("text_hash").eqNullSafe(F.col("component_hash"))
    rows = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"), F.first(first).alias("first"))
    single = docs.join(_keys(rows.where("not first or rows > 1")), _same_document(), "left_anti")
    repeated = docs.join(_keys(rows.where("first and rows > 1")), _same_document(), "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


@keeps_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain PASSAGE_WORDS consecutive words of a benchmark item.

    Shorter items drop nothing: a short answer of common words also stands in many clean documents.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.regexp_count("text", F.lit(WORD)) >= PASSAGE_WORDS)
    found = benchmark_overlap(docs, items, window=PASSAGE_WORDS)
    return docs.join(_keys(found.where("n_hit > 0")), _same_document(), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; TOKENIZER_DIR names the tokenizer's folder."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored before the next.

    ``languages`` names the languages to keep; by default all are.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if stage is keep_known_languages:
            stage = partial(stage, languages=languages)
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
