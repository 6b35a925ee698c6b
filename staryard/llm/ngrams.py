"""Linear text classifiers over hashed byte n-grams, for several yes/no questions at once.

Features are runs of 2 to 4 bytes, hashed into SLOTS columns; a text is the share of each
column. Training rows are a bounded sample. Executors turn them into counts, and the
weights are fitted on those. Scoring reads each text once and is vectorised over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staryard.llm.scratch import staged
from staryard.llm.words import text_slices

SIZES = (2, 3, 4)
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
RATE = 0.5
EPOCHS = 6

# What a byte counts as. For languages, only letters matter: A-Z count as a-z, other ASCII as space.
ANY_BYTE = np.arange(256, dtype=np.uint8)
LETTERS_ONLY = np.full(256, 0x20, dtype=np.uint8)
LETTERS_ONLY[0x61:0x7B] = LETTERS_ONLY[0x41:0x5B] = np.arange(0x61, 0x7B, dtype=np.uint8)
LETTERS_ONLY[0x80:] = np.arange(0x80, 0x100, dtype=np.uint8)


def text_slots(texts: pa.Array, table: np.ndarray) -> Iterator[np.ndarray]:
    """The feature columns of each text, one entry for each n-gram (texts are padded with spaces)."""
    before, after, nothing = (pa.scalar(text, pa.large_string()) for text in (" ", " " * (max(SIZES) - 1), ""))
    padded = pc.binary_join_element_wise(before, texts.fill_null("").cast(pa.large_string()), after, nothing)
    edges = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = table[np.frombuffer(padded.buffers()[2], dtype=np.uint8)]
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        codes = data[low:high].astype(np.uint32)
        count, gram, slots = high - low - max(SIZES) + 1, np.zeros(high - low, dtype=np.uint32), []
        for size in range(1, max(SIZES) + 1):
            gram = gram[:high - low - size + 1] * np.uint32(256) + codes[size - 1:]
            if size in SIZES:
                slots.append(((gram[:count] + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS))
        yield np.concatenate(slots)


def bounded_sample(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, the same ones every time.

    ``labelled`` has the columns ``id``, ``text`` and ``label``. Ids are chosen first, so texts
    of other rows are neither sorted nor shuffled; an id that repeats gives one row. The
    chosen ids have the lowest hashes of their label. Counts by the leading bits of the hash
    tell where to stop, so that only few more ids than needed are ranked.
    """
    ids = staged(labelled.select("id", "label").where("id is not null and label is not null").distinct()
                 .withColumn("hash", F.xxhash64("id")), "labelled-ids")
    part = F.shiftright("hash", 48)
    before = F.sum("ids").over(Window.partitionBy("label").orderBy("part")) - F.col("ids")
    ends = (ids.groupBy("label", part.alias("part")).agg(F.count("*").alias("ids")).withColumn("before", before)
            .where(F.col("before") < per_label).groupBy("label").agg(F.max("part").alias("end")))
    order = Window.partitionBy("label").orderBy("hash", "id")
    chosen = (ids.join(F.broadcast(ends), "label").where(part <= F.col("end"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("id", "label"))
    return labelled.where("text is not null").join(F.broadcast(chosen), ["id", "label"]).dropDuplicates(["id", "label"])


def _counter(table: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                pairs = [np.unique(slots, return_counts=True) for slots in text_slots(part.column("text"), table)]
                yield pa.record_batch([part.column("label"), pa.array([p[0].astype(np.int32) for p in pairs], pa.list_(pa.int32())),
                                       pa.array([p[1].astype(np.int32) for p in pairs], pa.list_(pa.int32()))],
                                      names=["label", "slots", "counts"])
    return count


def fit(sample: DataFrame, answers: dict[str, np.ndarray], table: np.ndarray) -> np.ndarray:
    """Fit one logistic model for each entry of the answers: weights of shape (SLOTS + 1, questions).

    ``answers`` maps each label to its 0/1 answers. The last row of the weights is the bias.
    """
    rows = sample.select("label", "text").mapInArrow(_counter(table), "label string, slots array<int>, counts array<int>")
    rows = rows.orderBy("label", "slots").toArrow()
    questions = len(next(iter(answers.values())))
    weights, seen = np.zeros((SLOTS + 1, questions)), np.full((SLOTS + 1, questions), 1e-8)
    labels, all_slots, all_counts = rows["label"].to_pylist(), rows["slots"].combine_chunks(), rows["counts"].combine_chunks()
    edges = all_slots.offsets.to_numpy()
    all_slots, all_counts = all_slots.values.to_numpy(), all_counts.values.to_numpy()
    random = np.random.default_rng(1)
    for epoch in range(EPOCHS):
        for k in random.permutation(len(labels)):
            counts = all_counts[edges[k]:edges[k + 1]]
            slots, shares = np.append(all_slots[edges[k]:edges[k + 1]], SLOTS), np.append(counts / counts.sum(), 1.0)
            own = weights[slots]
            wrong = 1 / (1 + np.exp(-np.clip(shares @ own, -30, 30))) - answers[labels[k]]
            slope = shares[:, None] * wrong
            seen[slots] += slope**2
            weights[slots] = own - RATE / (1 + epoch) * slope / np.sqrt(seen[slots])
    return weights


def margins(texts: pa.Array, weights: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The models' margins for each text: above 0 means yes."""
    out = np.empty((len(texts), weights.shape[1]))
    for row, slots in enumerate(text_slots(texts, table)):
        total = np.zeros(weights.shape[1])
        for low in range(0, len(slots), 1 << 16):
            some = weights.take(slots[low:low + (1 << 16)], axis=0)
            total += np.ones(len(some), dtype=weights.dtype) @ some
        out[row] = total / len(slots) + weights[-1]
    return out
