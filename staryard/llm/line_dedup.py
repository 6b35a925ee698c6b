"""Removing repeated lines, near repeats included, by a deletion-neighbourhood join.

Two lines are near repeats when inserting, deleting or replacing one word turns one into
the other; in short lines, one character. Then both lines, each with at most one word (or
character) left out, give the same variant: the variants are hashed and joined. A group of equal variants is never paired up. Lines that
left out the word at the same place differ in that word only, so each needs comparing with
the earliest of them; and a line that is whole meets only lines with one word more.

Only lines that share a half with another line can be near repeats, since one edit leaves
the other half as it was. Variants are made of those lines alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.llm.bitmaps import key_bitmap, may_contain
from staryard.llm.scratch import staged
from staryard.llm.words import RunHashes, hash_words, mix, text_slices

# In lines of fewer words one word is too much of the content: they are compared by characters.
EDIT_WORDS = 8
# Lines of fewer words (brackets, rules, single words) stay; their repeats are only reported.
LEAST_WORDS = 3
# A line that makes up more than this share of all lines is joined by broadcast: at most 1000 lines can.
COMMON_SHARE = 0.001

LINES = "doc_id long, text_hash long, line int, again boolean, tiny boolean, line_key long, halves array<long>"
TEXTS = "doc_id long, text_hash long, line int, line_key long, halves array<long>, text string"
VARIANTS = "line_key long, place int, variant long"


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, the text each belongs to and its number there."""
    lines = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    edges = lines.offsets.to_numpy()
    counts = np.diff(edges)
    owner = np.repeat(np.arange(len(counts)), counts)
    return lines.flatten(), owner, np.arange(len(owner)) - np.repeat(edges[:-1] - edges[0], counts)


def _hash_characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every character of each line, white space as one space between words: (hashes, offsets)."""
    plain = pc.replace_substring_regex(pc.ascii_lower(lines), r"[ \t-\r]+", " ")
    plain = pc.utf8_trim(plain, " ")
    codes = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    sizes = np.asarray(pc.utf8_length(plain), dtype=np.int64)
    return mix(codes.astype(np.uint64) + np.uint64(1 << 32)), np.append(0, np.cumsum(sizes))


def _hash_units(lines: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, RunHashes, np.ndarray, np.ndarray]:
    """What edits are counted in: the words of long lines, the characters of short ones.

    Takes the lines and their word hashes; returns the lines that are compared, the runs of
    all their units, and where each line's units begin and end.
    """
    size = np.diff(offsets)
    long, short = np.flatnonzero(size >= EDIT_WORDS), np.flatnonzero((size >= LEAST_WORDS) & (size < EDIT_WORDS))
    letters, edges = _hash_characters(lines.take(pa.array(short)))
    edges = edges + len(hashes)
    used = np.concatenate([long, short])
    low, high = np.concatenate([offsets[:-1][long], edges[:-1]]), np.concatenate([offsets[1:][long], edges[1:]])
    order = np.argsort(used)
    return used[order], RunHashes(np.concatenate([hashes, letters])), low[order], high[order]


def _half_keys(runs: RunHashes, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the halves that one edit can leave untouched, and the line of each key.

    The shorter of two lines within one edit of each other has n or n - 1 words, so half of
    either number counts. One half of that size, at the start or the end, is the same in both.
    """
    size = high - low
    longer, even = size // 2, np.flatnonzero(size % 2 == 0)
    lines = np.concatenate([np.arange(len(size))] * 2 + [even] * 2)
    begin = np.concatenate([low, high - longer, low[even], high[even] - longer[even] + 1])
    end = np.concatenate([low + longer, high, low[even] + longer[even] - 1, high[even]])
    side = np.repeat(np.array([0, 1, 0, 1], dtype=np.uint64), [len(size), len(size), len(even), len(even)])
    keys = runs.of(begin, end) + side
    order = np.argsort(lines, kind="stable")
    return keys[order], lines[order]


def _lists(keys: np.ndarray, of: np.ndarray, rows: int) -> pa.Array:
    """The keys of each row as one list; ``of`` is ascending."""
    edges = np.append(0, np.cumsum(np.bincount(of, minlength=rows)))
    return pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(keys.view(np.int64)))


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that counts, whether the same text had it before, and the keys of its halves."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            lines, owner, number = _split_lines(part.column("text"))
            hashes, offsets = hash_words(lines)
            size, runs = np.diff(offsets), RunHashes(hashes)
            used = np.flatnonzero(size > 0)
            line_keys = runs.of(offsets[:-1][used], offsets[1:][used])
            again = np.ones(len(used), dtype=bool)
            again[np.unique(np.stack([owner[used].astype(np.uint64), line_keys]), axis=1, return_index=True)[1]] = False
            compared, units, low, high = _hash_units(lines, hashes, offsets)
            place = np.searchsorted(used, compared)
            new = ~again[place]
            keys, of = _half_keys(units, low[new], high[new])
            halves = _lists(keys, place[new][of], len(used))
            rows = pa.array(owner[used])
            yield pa.record_batch([part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                                   pa.array(number[used], pa.int32()), pa.array(again), pa.array(size[used] < LEAST_WORDS),
                                   pa.array(line_keys.view(np.int64)), halves],
                                  names=["doc_id", "text_hash", "line", "again", "tiny", "line_key", "halves"])


def _line_reader(shared: object) -> Callable:
    """The texts of lines that may share a half with another line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines, owner, number = _split_lines(part.column("text"))
                hashes, offsets = hash_words(lines)
                runs, (compared, units, low, high) = RunHashes(hashes), _hash_units(lines, hashes, offsets)
                keys, of = _half_keys(units, low, high)
                likely = may_contain(shared.value, keys)
                keys, (some, of) = keys[likely], np.unique(of[likely], return_inverse=True)
                used = compared[some]
                rows = pa.array(owner[used])
                yield pa.record_batch([part.column("doc_id").take(rows), part.column("text_hash").take(rows), pa.array(number[used], pa.int32()),
                                       pa.array(runs.of(offsets[:-1][used], offsets[1:][used]).view(np.int64)),
                                       _lists(keys, of, len(used)), lines.take(pa.array(used)).cast(pa.string())],
                                      names=["doc_id", "text_hash", "line", "line_key", "halves", "text"])
    return read


def _variant_maker(shared: object | None) -> Callable:
    """Each line as it is (place -1) and with each of its words or characters left out (their place).

    With a bitmap, only variants that may be shared.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                _, runs, low, high = _hash_units(part.column("text"), *hash_words(part.column("text")))
                size = high - low
                owner = np.repeat(np.arange(len(size)), size)
                left_out = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
                rows = np.concatenate([np.arange(len(size)), owner])
                place = np.concatenate([np.full(len(size), -1), left_out])
                variants = np.concatenate([runs.of(low, high), runs.without(low[owner], high[owner], low[owner] + left_out)])
                if shared is not None:
                    likely = may_contain(shared.value, variants)
                    rows, place, variants = rows[likely], place[likely], variants[likely]
                yield pa.record_batch([part.column("line_key").take(pa.array(rows)), pa.array(place, pa.int32()),
                                       pa.array(variants.view(np.int64))], names=["line_key", "place", "variant"])
    return make


def within_one_edit(one: Sequence, other: Sequence) -> bool:
    """Whether at most one item (word or character) has to be inserted, deleted or replaced."""
    if abs(len(one) - len(other)) > 1:
        return False
    shorter, same = min(len(one), len(other)), 0
    while same < shorter and one[same] == other[same]:
        same += 1
    return (one[same + 1:] == other[same + 1:] or one[same + 1:] == other[same:] or one[same:] == other[same + 1:])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def units(text: str) -> list[bytes] | str:
        words = text.encode().lower().split()
        return words if len(words) >= EDIT_WORDS else b" ".join(words).decode()

    def near_repeat(one: list[bytes] | str, other: list[bytes] | str) -> bool:
        return type(one) is type(other) and within_one_edit(one, other)
    for batch in batches:
        near = [near_repeat(units(one), units(other))
                for one, other in zip(batch.column("text").to_pylist(), batch.column("earlier_text").to_pylist())]
        yield batch.select(["line_key"]).filter(pa.array(near, pa.bool_()))


def _near_repeats(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Keys of distinct lines for which an earlier line within one edit exists."""
    # Bitmaps of what is shared keep nearly all other lines and variants out of the joins.
    broadcast = rows.sparkSession.sparkContext.broadcast
    shared = staged(distinct.select(F.explode("halves").alias("half")).groupBy("half").agg(F.count("*").alias("lines"))
                    .where("lines > 1").select("half"), "shared-halves")
    found = (rows.mapInArrow(_line_reader(broadcast(key_bitmap(shared, "half"))), TEXTS).groupBy("line_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line", "text_hash")).alias("first"), F.first("halves").alias("halves"), F.first("text").alias("text")))
    found = staged(found, "likely-lines")
    likely = found.select("line_key", F.explode("halves").alias("half")).join(shared, "half").select("line_key").distinct()
    texts = staged(found.drop("halves").join(likely, "line_key"), "lines")

    lines = texts.select("line_key", "text")
    several = staged(lines.mapInArrow(_variant_maker(None), VARIANTS).groupBy("variant").agg(F.count("*").alias("lines"))
                     .where("lines > 1").select("variant"), "shared-variants")
    variants = lines.mapInArrow(_variant_maker(broadcast(key_bitmap(several, "variant"))), VARIANTS)
    placed = staged(variants.join(several, "variant").join(texts.select("line_key", "first"), "line_key"), "variants")
    least = placed.groupBy("variant", "place").agg(F.min(F.struct("first", "line_key")).alias("least"))
    groups = least.groupBy("variant").agg(F.min(F.when(F.col("place") < 0, F.col("least"))).alias("whole"),
                                          F.min(F.when(F.col("place") >= 0, F.col("least"))).alias("shortened"))
    met = (placed.join(groups, "variant")
           .select("line_key", "first", F.when(F.col("place") < 0, F.col("shortened")).otherwise(F.col("whole")).alias("earlier"))
           .unionByName(placed.join(least.where("place >= 0").withColumnRenamed("least", "earlier"), ["variant", "place"])
                        .select("line_key", "first", "earlier"))
           .where("earlier.first < first").groupBy("line_key").agg(F.min("earlier").alias("earlier")))
    pairs = (met.select("line_key", F.col("earlier.line_key").alias("earlier_key"))
             .join(texts.select("line_key", "text"), "line_key")
             .join(texts.select(F.col("line_key").alias("earlier_key"), F.col("text").alias("earlier_text")), "earlier_key"))
    return pairs.select("line_key", "text", "earlier_text").mapInArrow(_verify, "line_key long")


def _join_lines(lines: DataFrame, found: DataFrame) -> DataFrame:
    """Join lines with what is known of them by key; very common lines stay where they are."""
    total = found.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") > COMMON_SHARE * total
    frequent = found.where(common)
    rest = lines.join(F.broadcast(frequent.select("line_key")), "line_key", "left_anti")
    return lines.join(F.broadcast(frequent), "line_key").unionByName(rest.join(found.where(~common), "line_key"))


def dedup_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier one, over all documents.

    Lines are compared by their words (between white space; A-Z count as a-z). A line goes if
    an earlier line, by id and then line number, has the same words or is one edit away: one
    word from EDIT_WORDS words on, one character in shorter lines. Lines of fewer than
    LEAST_WORDS words stay, since brackets and single words belong to their surroundings.

    Returns the input's columns, with the shorter text, and two more, which replace columns of
    these names: ``dropped_lines``, the numbers of the lines that went, from 0, and
    ``repeated_short_lines``, those of lines below LEAST_WORDS words that repeat an earlier
    one and stayed. NULL texts stay NULL, and texts without repeats stay as they were. Rows
    that repeat an id don't count as earlier than each other; NULL ids come after all others.
    Other columns may have any names.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                            F.col(text_column).alias("text"))
    lines = staged(rows.mapInArrow(_read_lines, LINES), "lines")
    distinct = staged(lines.where("not again").groupBy("line_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("documents"), F.first("halves").alias("halves")), "distinct-lines")
    near = _near_repeats(rows, distinct.where("size(halves) > 0")).distinct().withColumn("near", F.lit(True))
    repeated = staged(distinct.select("line_key", "first_id", "documents").join(near, "line_key", "left")
                      .where("near or documents > 1"), "repeated-lines")
    across = (_join_lines(lines.where("not again").select("doc_id", "text_hash", "line", "tiny", "line_key"), repeated)
              .where("near or first_id < doc_id or (doc_id is null and first_id is not null)"))
    # A near repeat goes wherever it stands; where it stands again in the same text, it goes anyway.
    found = (across.select("doc_id", "text_hash", "line", "tiny").union(lines.where("again").select("doc_id", "text_hash", "line", "tiny"))
             .groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.when(~F.col("tiny"), F.col("line")))).alias("dropped"),
                  F.array_sort(F.collect_set(F.when(F.col("tiny"), F.col("line")))).alias("short")))

    kept = [name for name in documents.columns if name.lower() not in ("dropped_lines", "repeated_short_lines")]
    whole = documents.select(F.col(id_column).cast("long").alias("own_id"), F.xxhash64(text_column).alias("own_hash"),
                             F.struct(*[F.col(f"`{name}`") for name in kept]).alias("document"))
    joined = whole.join(found, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    text = F.col("document").getField(text_column)

    # The one-element array binds the lines, so that a text is split once and not once for each line.
    def rest(lines: Column) -> Column:
        kept_lines = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept_lines, lambda k: F.get(lines, k)), "\n")
    shorter = F.when(F.size("dropped") > 0, F.transform(F.array(F.split(text, "\n")), rest)[0]).otherwise(text)
    none = F.array().cast("array<int>")
    return joined.select(*[(shorter if name == text_column else F.col("document").getField(name)).alias(name) for name in kept],
                         F.coalesce("dropped", none).alias("dropped_lines"), F.coalesce("short", none).alias("repeated_short_lines"))
