"""Document quality from the text and from the site it comes from.

A text classifier gives each document a probability of being good. Sites and the sections
below them get a posterior share of good documents: a site with few documents is drawn
towards the average of all, a section towards its site, by amounts estimated from how much
sites and sections really differ. The document's own evidence is left out of its site's, so
it isn't counted twice. Both are then combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.llm import ngrams
from staryard.llm.scratch import staged
from staryard.llm.words import text_slices

SURE = 0.001  # probabilities stay this far from 0 and 1


def _scorer(model: object) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                good = 1 / (1 + np.exp(-np.clip(ngrams.margins(part.column("text"), model.value, ngrams.ANY_BYTE)[:, 0], -30, 30)))
                names = [name for name in part.schema.names if name != "text"]
                yield pa.record_batch([*(part.column(name) for name in names), pa.array(np.clip(good, SURE, 1 - SURE).astype(float))],
                                      names=[*names, "text_score"])
    return score


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    ``groups`` has ``n`` documents and ``good``, their summed scores; ``mean`` is the prior.
    Groups that differ no more than chance would have them get a strong prior.
    """
    share = F.col("good") / F.col("n")
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (share - mean)**2).alias("between"), F.count("*").alias("groups"),
                     F.sum(F.col("n") * mean * (1 - mean)).alias("within")).first()
    if not row.n:
        return 1.0
    within = row.within / row.n
    spread = max((row.between - row.groups * within) / row.n, within / 10_000)
    return float(min(10_000.0, max(1.0, within / spread - 1)))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def quality_scores(documents: DataFrame, labelled: DataFrame, site_column: str, section_column: str, id_column: str = "doc_id",
                   text_column: str = "text", per_label: int = 2000, threshold: float = 0.5) -> DataFrame:
    """Score every document: ``doc_id``, ``text_score``, ``site_score``, ``section_score``, ``quality``, ``kept``.

    ``labelled`` has the columns ``id``, ``text`` and ``label`` ('1' good, '0' not); at most
    ``per_label`` rows of each are used for training. All scores are from 0 to 1;
    ``quality`` combines them, and ``kept`` says whether it reaches ``threshold``. NULL and empty texts are scored
    as texts without content. NULL sites and sections count as one each. Without labelled
    rows of both kinds, every score is one half.
    """
    sample = ngrams.bounded_sample(labelled, per_label)
    labels = {row[0] for row in labelled.where("id is not null and text is not null").select("label").distinct().collect()}
    weights = (ngrams.fit(sample, {"0": np.zeros(1), "1": np.ones(1)}, ngrams.ANY_BYTE) if {"0", "1"} <= labels
               else np.zeros((ngrams.SLOTS + 1, 1)))
    model = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"),
                            F.coalesce(F.col(section_column).cast("string"), F.lit("")).alias("section"), F.col(text_column).alias("text"))
    scored = staged(rows.mapInArrow(_scorer(model), "doc_id long, site string, section string, text_score double"), "scores")

    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_good") / F.sum("site_n")).first()[0]
    mean = F.lit(min(1 - SURE, max(SURE, 0.5 if total is None else total)))
    site_prior = _strength(sites.select(F.col("site_n").alias("n"), F.col("site_good").alias("good")), mean)
    known = sections.join(sites, "site")
    section_prior = _strength(known, F.greatest(F.lit(SURE), F.least(F.lit(1 - SURE), F.col("site_good") / F.col("site_n"))))

    own = F.col("text_score")
    return (scored.join(known, ["site", "section"])
            .withColumn("site_score", (F.col("site_good") - own + site_prior * mean) / (F.col("site_n") - 1 + site_prior))
            .withColumn("section_score", (F.col("good") - own + section_prior * F.col("site_score")) / (F.col("n") - 1 + section_prior))
            .withColumn("quality", 1 / (1 + F.exp(-(_logit(own) + _logit(F.col("section_score")) - _logit(mean)))))
            .select("doc_id", "text_score", "site_score", "section_score", "quality", (F.col("quality") >= threshold).alias("kept")))
