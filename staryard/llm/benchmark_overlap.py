"""Training texts that contain benchmark passages, found by winnowing.

A benchmark window is ``window`` consecutive words of an item. Of the k-grams inside each
window, the one with the smallest hash is its fingerprint. The choice depends on the words
of the window alone, so a window that occurs in a training text leaves the same fingerprint
there: no shared window can be missed. Fingerprints of both sides are joined, and each match
is extended to the words around it, which tells exactly which windows are shared.

Training fingerprints are first looked up in a bitmap of the benchmark's, whose size is
fixed whatever the benchmark's is. It never loses a match, and for all but huge benchmarks
it leaves next to nothing to shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staryard.llm.bitmaps import key_bitmap, may_contain
from staryard.llm.scratch import staged
from staryard.llm.words import LETTER_WORDS, gram_hashes, hash_words, text_slices

HITS = "array<struct<fingerprint:long,size:int,place:int,words:array<long>>>"


def _selected(grams: np.ndarray, ends: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Positions of the smallest k-gram of each whole window (the last one among equals)."""
    count = max(0, len(grams) - window + gram)
    least, place = grams[:count].copy(), np.arange(count)
    for step in range(1, window - gram + 1):
        later = grams[step:step + count]
        better = later <= least
        least[better] = later[better]
        place[better] = np.flatnonzero(better) + step
    whole = np.arange(count) + window <= ends[:count]
    return np.unique(place[whole])


def _fingerprints(texts: pa.Array, window: int, gram: int, short: list[int] | None, bitmap: np.ndarray | None,
                  padding: int) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts of the texts, and their fingerprints with the words around them.

    ``short`` gives the sizes below ``window`` at which every run of words is a fingerprint;
    None stands for the whole text of each text that is shorter than a window.
    """
    hashes, offsets = hash_words(texts, LETTER_WORDS)
    counts = np.diff(offsets)
    begins, ends = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]

    def add(size: int, at: np.ndarray, keys: np.ndarray, before: int, after: int) -> None:
        if bitmap is not None:
            known = may_contain(bitmap, keys)
            at, keys = at[known], keys[known]
        near = at[:, None] + np.arange(-before, after)
        inside = (near >= begins[at][:, None]) & (near < ends[at][:, None])
        words = np.where(inside, hashes[np.clip(near, 0, len(hashes) - 1)] if len(hashes) else 0, np.uint64(padding))
        owner = np.searchsorted(offsets, at, side="right") - 1
        for text, place, key, around in zip(owner.tolist(), (at - begins[at] - before).tolist(),
                                            keys.astype(np.int64).tolist(), words.astype(np.int64).tolist()):
            found[text].append({"fingerprint": key, "size": size, "place": place, "words": around})

    grams = gram_hashes(hashes, gram)
    at = _selected(grams, ends, window, gram)
    add(window, at, grams[at], window - gram, window)
    for size in range(1, window) if short is None else short:
        grams = gram_hashes(hashes, size)
        begin, end = begins[:len(grams)], ends[:len(grams)]
        at = np.flatnonzero(np.arange(len(grams)) + size <= end if short is not None
                            else (np.arange(len(grams)) == begin) & (end - begin == size))
        add(size, at, grams[at], 0, size)
    return counts, found


def _fingerprinter(window: int, gram: int, short: list[int] | None, bitmap: object, padding: int) -> Callable:
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, found = _fingerprints(part.column("text"), window, gram, short,
                                              bitmap.value if bitmap else None, padding)
                hits = pa.array(found, pa.list_(pa.struct([("fingerprint", pa.int64()), ("size", pa.int32()),
                                                           ("place", pa.int32()), ("words", pa.list_(pa.int64()))])))
                rest = [part.column(name) for name in part.schema.names if name != "text"]
                yield pa.record_batch([*rest, pa.array(counts, pa.int64()), hits],
                                      names=[*(n for n in part.schema.names if n != "text"), "n_words", "hits"])
    return fingerprint


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", window: int = 10,
                      gram: int = 5) -> DataFrame:
    """Find the words of each document that lie in an occurrence of a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. An
    item of fewer than ``window`` words, but not none, is one window of its own length.

    Returns one row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_words``, ``n_hit`` (words in shared windows) and ``items`` (the sorted distinct ids
    of the items with shared windows, as strings). NULL and empty texts have no words, and
    an empty benchmark hits nothing. Items with a NULL id count for ``n_hit`` but aren't listed.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.xxhash64(item_text_column).alias("item_text"),
                             F.col(item_text_column).alias("text")).where("text is not null")
    known = (items.groupBy("item_text").agg(F.first("text").alias("text"))
             .mapInArrow(_fingerprinter(window, gram, None, None, 1), f"item_text long, n_words long, hits {HITS}")
             .select("item_text", F.inline("hits")))
    known = staged(known, "fingerprints")
    short = sorted(row["size"] for row in known.where(F.col("size") < window).select("size").distinct().collect())
    spark = documents.sparkSession
    bitmap = spark.sparkContext.broadcast(key_bitmap(known, "fingerprint"))

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                            F.col(text_column).alias("text"))
    found = staged(rows.mapInArrow(_fingerprinter(window, gram, short, bitmap, 0),
                                   f"doc_id long, text_hash long, n_words long, hits {HITS}"), "hits")
    hits = found.where("size(hits) > 0").select("text_hash", F.inline("hits")).distinct()
    other = known.select("item_text", "fingerprint", "size", F.col("words").alias("item_words"),
                         F.col("place").alias("item_place"))
    shared = (hits.join(other, ["fingerprint", "size"])
              .withColumn("at", F.explode(F.expr("filter(sequence(0, size(words) - size), o -> "
                                                 "slice(words, o + 1, size) = slice(item_words, o + 1, size))")))
              .select("text_hash", "item_text", (F.col("place") + F.col("at")).alias("low"), "size").distinct())
    shared = staged(shared, "shared")

    before = Window.partitionBy("text_hash").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    spans = shared.groupBy("text_hash", "low").agg((F.col("low") + F.max("size")).alias("high"))
    covered = (spans.withColumn("seen", F.coalesce(F.max("high").over(before), F.lit(0)))
               .groupBy("text_hash").agg(F.sum(F.greatest(F.lit(0), F.col("high") - F.greatest("low", "seen"))).alias("n_hit")))
    listed = (shared.select("text_hash", "item_text").distinct().join(items.select("item", "item_text").distinct(), "item_text")
              .groupBy("text_hash").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (found.select("doc_id", "text_hash", "n_words").join(covered.join(listed, "text_hash", "left"), "text_hash", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
