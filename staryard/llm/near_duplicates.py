"""Near-duplicate texts: MinHash buckets, odd-sketch filtering, exact confirmation.

Every text becomes its set of word shingles. Texts with equal sets are one class from the
start. MinHash samples of each class are hashed in bands; classes that share a band are
candidates. The samples are also folded into a parity bitmap (an odd sketch): the
population count of two bitmaps' XOR estimates high similarities closely, which discards
most candidates without reading a text. What remains is confirmed on the full shingle sets.

Large groups of near copies are never expanded into all their pairs. A first pass links
each class to its best matches among its neighbours in sorted buckets, which joins nearly
all of a group. A second pass then compares only classes of a bucket that are still in
different components, so every link between them is found as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staryard.llm.components import connected_components
from staryard.llm.scratch import staged
from staryard.llm.words import gram_hashes, hash_words, mix, shingle_set, text_slices

SAMPLES = 256
SKETCH_BITS = 512
BAND_ROWS = 6
# Accepted chance of missing a pair that is exactly at the threshold, in the buckets.
MISS = 1e-4
# The same for the sketch filter, and for the first pass, whose misses the second pass finds.
SKETCH_MISS = 1e-5
FIRST_PASS_MISS = 0.05
# Neighbours on each side that the first pass compares in a sorted bucket, and links it keeps for each class.
NEIGHBOURS = 8
BEST_LINKS = 3

_FACTORS = (np.random.default_rng(7).integers(0, 2**32, SAMPLES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
SKETCH_SCHEMA = ("doc_id long, text_hash long, n_shingles long, set_id binary, "
                 "buckets array<long>, sketch array<long>")


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, offsets = hash_words(texts)
    grams = np.append(gram_hashes(hashes, size), np.zeros(size, dtype=np.uint64))
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield shingle_set(hashes[low:high], grams[low:high], size)


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """SAMPLES independent minimum hashes of a set; cost and memory are linear in the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for low in range(0, len(values), 1024):
        np.minimum(least, (_FACTORS[:, None] * values[None, low:low + 1024]).min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a bitmap of SKETCH_BITS parities, as 64-bit words."""
    place = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    place = (place % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), -1), axis=1).view(np.int64)


def most_flips(similarity: float, miss: float) -> int:
    """The XOR population count that a pair of this similarity exceeds with a chance of at most ``miss``.

    The number of differing samples is binomial, and each of them flips two random bits.
    """
    bits = np.arange(SKETCH_BITS + 1)
    odd = (bits == 0).astype(float)  # chances of each count after the flips so far
    chances = np.zeros(SKETCH_BITS + 1)
    for differing in range(SAMPLES + 1):
        chances += math.comb(SAMPLES, differing) * (1 - similarity)**differing * similarity**(SAMPLES - differing) * odd
        for _ in range(2):
            more, fewer = odd * (SKETCH_BITS - bits) / SKETCH_BITS, odd * bits / SKETCH_BITS
            odd = np.append(0, more[:-1]) + np.append(fewer[1:], 0)
    return int(np.argmax(1 - np.cumsum(chances) <= miss))


def band_count(threshold: float) -> int:
    """Bands needed to miss a pair at the threshold with a chance of at most MISS."""
    needed = math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS)) if threshold < 1 else 1
    if needed * BAND_ROWS > SAMPLES:
        raise ValueError(f"a threshold of {threshold} needs more than {SAMPLES} samples")
    return needed


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1],
                                    pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sketcher(size: int, bands: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, ids, samples = [], [], np.empty((part.num_rows, SAMPLES), dtype=np.uint32)
                for row, shingles in enumerate(shingle_sets(part.column("text"), size)):
                    counts.append(len(shingles))
                    digest = np.array([shingles.sum(), (shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum()],
                                      dtype=np.uint64)
                    ids.append(digest.tobytes() if len(shingles) else None)
                    samples[row] = min_samples(shingles)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (part.num_rows, bands)).copy()
                for k in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x100000001B3) + samples[:, k:bands * BAND_ROWS:BAND_ROWS])
                yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), pa.array(counts, pa.int64()),
                                       pa.array(ids, pa.binary()), _lists(keys), _lists(odd_sketches(samples))],
                                      names=["doc_id", "text_hash", "n_shingles", "set_id", "buckets", "sketch"])
    return sketch


def _neighbour_links(flips: int) -> Callable:
    """Compare each row with the rows just before it in the same bucket, across batch borders."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            known = 0 if before is None else before.num_rows
            bucket = table["bucket"].to_numpy()
            sketch = np.column_stack([table[f"s{k}"].to_numpy() for k in range(SKETCH_BITS // 64)])
            ids = table["set_id"].combine_chunks()
            for step in range(1, NEIGHBOURS + 1):
                later = np.arange(max(step, known), len(bucket))
                later = later[bucket[later] == bucket[later - step]]
                apart = np.bitwise_count((sketch[later] ^ sketch[later - step]).view(np.uint64)).sum(axis=1, dtype=np.int32)
                close = apart <= flips
                yield pa.record_batch([ids.take(pa.array(later[close])), ids.take(pa.array(later[close] - step)),
                                       pa.array(apart[close])], names=["a", "b", "apart"])
            before = table.slice(max(0, table.num_rows - NEIGHBOURS)).to_batches()
            before = before[0] if before else None
    return link


def _shingler(size: int) -> Callable:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = pa.array([shingles.view(np.int64) for shingles in shingle_sets(part.column("text"), size)], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("set_id"), sets], names=["set_id", "shingles"])
    return shingle


def _confirmer(size: int, threshold: Fraction) -> Callable:
    """Keep the pairs whose full shingle sets reach the threshold, in whole numbers."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_a"):
                keep = []
                for one, other in zip(shingle_sets(part.column("text_a"), size), shingle_sets(part.column("text_b"), size)):
                    shared = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(shared * threshold.denominator
                                >= threshold.numerator * (len(one) + len(other) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.85, shingle_words: int = 5) -> DataFrame:
    """Group documents that a chain of similar texts connects.

    Two texts are linked when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold`` (0.8 or more is what the sample size is made for).
    Words end at white space; A-Z count as a-z. A text of fewer words has its whole sequence
    as its one shingle.

    Returns one row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_shingles``, ``component_id`` (the smallest id that links lead to), ``component_hash``
    (the text of that id) and ``kept`` (whether it is the row's own id). NULL texts, and texts without words, are linked
    with nothing. Rows that repeat an id are judged by their own text. A NULL id is no
    component's smallest id unless nothing else is in it. Other columns are ignored.
    """
    ratio = Fraction(str(threshold))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                            F.xxhash64(text_column).alias("text_hash"))
    sketched = staged(rows.mapInArrow(_sketcher(shingle_words, band_count(threshold)), SKETCH_SCHEMA), "sketches")
    sets = staged(sketched.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("source"),
        F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"),
        F.first("sketch").alias("sketch")), "sets")
    members = _bucket_members(sets)
    texts = _candidate_texts(rows, sets, members)

    links = staged(_confirmed(_best_links(members, threshold), texts, shingle_words, ratio), "links")
    across = _links_across(members, connected_components(links), texts, shingle_words, ratio)
    links = links.union(_confirmed(across, texts, shingle_words, ratio))
    roots = connected_components(links)
    grouped = (sets.select("set_id", "source").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    smallest = grouped.groupBy("root").agg(F.min("source").alias("smallest"))
    found = grouped.join(smallest, "root").select("set_id", "smallest")
    return (sketched.select("doc_id", "text_hash", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("smallest.doc_id", "doc_id").alias("component_id"),
                    F.coalesce("smallest.text_hash", "text_hash").alias("component_hash"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Classes that share a bucket with another class, with their sketches."""
    keys = sets.select("set_id", F.posexplode("buckets").alias("band", "bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    sketches = sets.select("set_id", "n_shingles", "buckets", *[F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_BITS // 64)])
    return staged(keys.join(shared, "bucket").join(sketches, "set_id"), "buckets")


def _candidate_texts(rows: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each class that has a candidate."""
    wanted = (sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
              .select("set_id", F.col("source.doc_id").alias("source_id"), F.col("source.text_hash").alias("source_hash")))
    found = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("source_id")) & (F.col("text_hash") == F.col("source_hash")))
    return staged(found.groupBy("set_id").agg(F.first("text").alias("text")), "texts")


def _best_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each class, its most similar neighbours over all its sorted buckets."""
    placed = members.withColumn("place", F.xxhash64("set_id"))
    near = (placed.repartitionByRange("bucket", "place").sortWithinPartitions("bucket", "place")
            .mapInArrow(_neighbour_links(most_flips(threshold, FIRST_PASS_MISS)), "a binary, b binary, apart int"))
    both = near.union(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "apart")).distinct()
    order = Window.partitionBy("a").orderBy("apart", "b")
    return (both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= BEST_LINKS)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _links_across(members: DataFrame, roots: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Candidate pairs whose classes share a bucket but are in different components.

    Buckets with the same most frequent component form a cluster. Its classes are described by
    their differences from its majority, the shingles that more than half of them hold. With
    d(x) differences and c = (1 - threshold) / (1 + threshold), let q(x) = d(x) - c * |x|. Then x and y
    are linked exactly when q(x) + q(y) <= 2 * (differences they share), so:

    * where q(x) + q(y) <= 0, both are linked to the class of least q, and a pair with that one does;
    * otherwise they share a difference. The number they need to share says how many of the
      one with the smaller q can be left out, and the most frequent ones are.

    Many copies that differ in places of their own thus give few pairs, and no link is lost.
    """
    known = staged(members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")), "known")
    main = (known.groupBy("bucket", "root").agg(F.count("*").alias("size"))
            .groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("cluster"), F.count("*").alias("parts"))
            .where("parts > 1").select("bucket", "cluster"))
    sketch = [f"s{k}" for k in range(SKETCH_BITS // 64)]
    marked = staged(known.join(main, "bucket").groupBy("cluster", "set_id").agg(
        *[F.first(name).alias(name) for name in ("root", "n_shingles", *sketch)]), "clusters")

    shingles = (texts.join(marked.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "text")
                .mapInArrow(_shingler(size), "set_id binary, shingles array<long>"))
    held = staged(marked.select("cluster", "set_id").join(shingles, "set_id"), "shingles")
    sizes = held.groupBy("cluster").agg(F.count("*").alias("classes"))
    majority = (held.select("cluster", F.explode("shingles").alias("shingle")).groupBy("cluster", "shingle").agg(F.count("*").alias("holders"))
                .join(sizes, "cluster").where("2 * holders > classes").groupBy("cluster").agg(F.collect_list("shingle").alias("majority")))
    usual = F.coalesce("majority", F.array().cast("array<long>"))
    weight, share = threshold.denominator + threshold.numerator, threshold.denominator - threshold.numerator
    apart = staged(
        held.join(majority, "cluster", "left")
        .select("cluster", "set_id", F.concat(F.array_except("shingles", usual), F.array_except(usual, "shingles")).alias("apart"),
                F.size("shingles").alias("held"))
        .withColumn("q", F.size("apart").cast("long") * weight - F.col("held") * share), "differences")
    nearest = apart.groupBy("cluster").agg(F.min(F.struct("q", "set_id")).alias("least"))

    # What a pair must share, seen from the smaller q, if the other class isn't linked to the one of least q.
    least = F.col("least.q")
    shared = F.when(F.col("q") > -least, F.ceil(F.col("q") / weight)).otherwise(F.floor((F.col("q") - least) / (2 * weight)) + 1)
    differences = staged(
        apart.join(nearest, "cluster").select("cluster", "set_id", "q", (F.size("apart") - shared + 1).alias("needed"),
                                              (F.col("q") > -least).alias("far"), F.explode("apart").alias("shingle")), "exploded")
    rare = differences.groupBy("cluster", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("cluster", "set_id").orderBy("holders", "shingle")
    alone = differences.groupBy("cluster", "set_id").agg(F.count("*").alias("all"))
    common = differences.join(rare, ["cluster", "shingle"])
    places = common.withColumn("place", F.row_number().over(order)).withColumn("common", F.count("*").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    first = places.join(alone, ["cluster", "set_id"]).where(F.col("all") - F.col("common") + F.col("place") <= F.col("needed"))
    pairs = (first.select("cluster", "shingle", F.col("set_id").alias("a"), F.col("q").alias("q_a"))
             .join(common.where("far").select("cluster", "shingle", F.col("set_id").alias("b"), F.col("q").alias("q_b")), ["cluster", "shingle"])
             .where("a != b and q_a <= q_b").select("cluster", "a", "b"))
    direct = (apart.join(nearest, "cluster").where((F.col("q") + least <= 0) & (F.col("set_id") != F.col("least.set_id")))
              .select("cluster", F.col("set_id").alias("a"), F.col("least.set_id").alias("b")))

    def described(side: str) -> DataFrame:
        return marked.select("cluster", F.col("set_id").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in ("root", *sketch)])
    flips = sum((F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in sketch), F.lit(0))
    return (pairs.union(direct).distinct().join(described("a"), ["cluster", "a"]).join(described("b"), ["cluster", "b"])
            .where((F.col("root_a") != F.col("root_b")) & (flips <= most_flips(float(threshold), SKETCH_MISS)))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmer(size, threshold), "a binary, b binary"))
