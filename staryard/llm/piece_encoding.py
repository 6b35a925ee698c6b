"""SentencePiece ids for whole texts, each with the bytes of the original text it stands for.

A text is normalised here, by the longest entry of the model's compiled character map at each
place, and every normalised byte records the source byte it came from. The sentencepiece
library then only splits normalised words into pieces. Adding up piece lengths gives places in
the normalised text, and the record leads from there to spans of the original bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staryard.llm.words import text_slices

SPACE = "▁"  # stands for a space in pieces
_SPACE_BYTES = np.frombuffer(SPACE.encode(), dtype=np.uint8)
WORD_BORDER = re.compile(f"[^{SPACE}](?={SPACE})")
# Characters handed to the library in one go.
PART = 1 << 18

# Field numbers of the model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_USER_DEFINED = 4
# Appended to a model, these settings turn its own normalisation off: an empty map, and no for the three options.
_PLAIN = bytes([_NORMALIZER << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffer message, in order: numbers, or the bytes of longer values."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value
    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and what replaces each."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4")
        self.texts = np.frombuffer(compiled[4 + size:], dtype=np.uint8)
        self.ends = np.flatnonzero(self.texts == 0)

    @staticmethod
    def _below(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of ``data``: the length of the longest entry that starts there, and its replacement.

        Only the places ``at`` are looked up; elsewhere, and without an entry, the length is 0.
        """
        lengths, found = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64)
        node, depth = np.full(len(at), self._below(self.units[:1])[0]), 0
        while len(at):
            byte = data[at + depth]
            unit = self.units[node ^ byte]
            fits = (unit & 0x800000FF) == byte
            at, unit, depth = at[fits], unit[fits], depth + 1
            node = (node[fits] ^ byte[fits]) ^ self._below(unit)
            ends = (unit >> 8) & 1 == 1
            lengths[at[ends]], found[at[ends]] = depth, self.units[node[ends]] & 0x7FFFFFFF
            more = at + depth < len(data)
            at, node = at[more], node[more]
        return lengths, found

    def replace(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the longest entry at each place, from left to right: new bytes, and the source of each.

        ``starts`` are the places where characters start. One without an entry stays.
        """
        lengths, found = self.longest(data, starts)
        taken = np.zeros(len(data) + 1, dtype=bool)
        taken[starts] = True
        after = np.append(starts[1:], len(data))
        wide = starts[lengths[starts] > after - starts]
        for place in wide.tolist():
            if taken[place]:
                taken[place + 1:place + lengths[place]] = False
        own = taken[starts]
        starts, after = starts[own], after[own]
        mapped = lengths[starts] > 0
        first = np.where(mapped, found[starts] + len(data), starts)
        sizes = np.where(mapped, self.ends[np.searchsorted(self.ends, found[starts])] - found[starts], after - starts)
        begins = np.cumsum(sizes) - sizes
        taken_from = np.arange(int(sizes.sum())) + np.repeat(first - begins, sizes)
        return np.concatenate([data, self.texts])[taken_from], np.repeat(starts, sizes)


class PieceCoder:
    """Encodes and decodes with one SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        fields = list(message_fields(model))
        merged = {kind: dict(field for key, value in fields if key == kind for field in message_fields(value))
                  for kind in (_TRAINER, _NORMALIZER, _DENORMALIZER)}
        if merged[_TRAINER].get(24) or merged[_DENORMALIZER].get(2) or any(
                dict(message_fields(value)).get(3) == _USER_DEFINED for key, value in fields if key == _PIECES):
            raise ValueError("models with user-defined symbols, spaces as suffixes or a map for decoding aren't supported")
        options = merged[_NORMALIZER]
        self.map = CharacterMap(options[2]) if options.get(2) else None
        self.prefix, self.tidy, self.escape = (bool(options.get(key, 1)) for key in (3, 4, 5))
        self.library = SentencePieceProcessor(model_proto=model + _PLAIN)
        count = self.library.get_piece_size()
        pieces = self.library.id_to_piece(list(range(count)))
        self.unknown = self.library.unk_id()
        self.is_byte = [self.library.is_byte(i) for i in range(count)]
        self.written = [b"" if self.library.is_control(i) else bytes([int(piece[3:5], 16)]) if self.is_byte[i]
                        else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.written[self.unknown] = merged[_TRAINER].get(44, " ⁇ ".encode())
        self.spaced = [piece.startswith(SPACE) for piece in pieces]
        self.sizes = np.array([1 if byte else len(piece.encode()) for piece, byte in zip(pieces, self.is_byte)])
        self.separable = SPACE in pieces and not any(WORD_BORDER.search(piece) for piece in pieces)
        self.control = {i for i in range(count) if self.library.is_control(i)}

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the place in the original bytes."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        if self.map:
            out, source = self.map.replace(data, starts)
        else:
            out, source = data, np.repeat(starts, np.diff(np.append(starts, len(data))))
        if self.tidy:  # one space between words, none around the text
            spaces = out == 0x20
            kept = ~(spaces & np.append(True, spaces[:-1])[:len(spaces)])
            out, source = out[kept], source[kept]
        end = len(data)
        if len(out) and self.prefix:
            out, source = np.append(np.uint8(0x20), out), np.append(source[0], source)
        if self.escape:
            spaces = out == 0x20
            sizes = np.where(spaces, 3, 1)
            source, out = np.repeat(source, sizes), np.repeat(out, sizes)
            out[np.repeat(spaces, sizes)] = np.tile(_SPACE_BYTES, int(spaces.sum()))
        normal = out.tobytes().decode()
        if self.tidy:
            shorter = normal.rstrip(SPACE if self.escape else " ")
            if len(shorter) < len(normal):
                size = len(shorter.encode())
                normal, end, source = shorter, int(source[size]), source[:size]
        return normal, np.append(source, end)

    def _parts(self, normal: str) -> Iterator[str]:
        """The text in parts of bounded size that split independently: each begins with a word's spaces."""
        low = 0
        while self.separable and len(normal) - low > PART:
            border = WORD_BORDER.search(normal, low + PART)  # far away only within one long word or run of spaces
            high = border.end() if border else len(normal)
            yield normal[low:high]
            low = high
        if low < len(normal):
            yield normal[low:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text, and the start and end of each in its UTF-8 bytes."""
        normal, source = self.normalize(text)
        ids = np.concatenate([np.empty(0, dtype=np.int32), *(self.library.encode(part, return_type="numpy") for part in self._parts(normal))])
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            surfaces = chain.from_iterable(self.library.encode(part, return_type=str) for part in self._parts(normal))
            sizes = np.array([1 if self.is_byte[i] else len(piece.encode()) for i, piece in zip(ids.tolist(), surfaces)])
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes].astype(np.int32), source[ends].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD, one for each."""
        if not self.control.isdisjoint(ids):  # they stand for nothing, but end a run of bytes
            data = "".join(self._text(list(run)) for silent, run in groupby(ids, self.control.__contains__) if not silent)
            ids = [i for i in ids if i not in self.control]
        else:
            data = self._text(ids)
        if self.prefix or self.tidy:
            for i in ids:
                if not self.spaced[i]:
                    break
                data = data[1:]
                if not self.tidy or self.written[i] != b" ":
                    break
        return data

    def _text(self, ids: list[int]) -> str:
        data = b"".join(map(self.written.__getitem__, ids))
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def load_coder(model_path: str) -> PieceCoder:
    """The coder of a model file, which every executor must be able to open; one for each process."""
    with open(model_path, "rb") as file:
        return PieceCoder(file.read())


def _lists(values: list[np.ndarray]) -> pa.Array:
    edges = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(edges, pa.array(np.concatenate(values), pa.int32()))


def _encoder(model_path: str, ends: bool) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_path)
        begin, end = coder.library.bos_id(), coder.library.eos_id()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    row = coder.encode(text or "")
                    if ends:
                        size = len((text or "").encode())
                        row = [np.concatenate([[a], x, [b]]).astype(np.int32)
                               for a, x, b in zip((begin, 0, 0), row, (end, size, size))]
                    rows.append(row)
                yield pa.record_batch([part.column("doc_id"), *map(_lists, zip(*rows))], names=["doc_id", "ids", "starts", "ends"])
    return encode


def encode_pieces(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                  add_ends: bool = True) -> DataFrame:
    """Encode every whole text with a SentencePiece model.

    Returns one row per input row: ``doc_id``, ``ids``, and ``starts`` and ``ends``, the span of
    UTF-8 bytes of the original text that each id stands for. The space added before a text has
    an empty span. A character that is spelled in bytes belongs to the last of them. With
    ``add_ends``, the model's begin and end ids enclose the others, with empty spans.

    A NULL text counts as an empty one, which has no other ids. Repeated rows and NULL ids are
    kept as they are; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_encoder(model_path, add_ends), f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def _rows(lists: pa.Array) -> Iterator[np.ndarray | None]:
    """The rows of a list column, one at a time, without copying them."""
    edges, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    for known, low, high in zip(lists.is_valid().to_pylist(), edges[:-1].tolist(), edges[1:].tolist()):
        yield values[low:high] if known else None


def decode_pieces(model_path: str) -> Callable:
    """A column function that turns lists of ids back into text; a NULL list gives NULL."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = load_coder(model_path)
        return pa.array((None if row is None else coder.decode(row.tolist()) for row in _rows(ids)), pa.string())
    return decode


def little_endian() -> Callable:
    """A column function that writes lists of ids as bytes: 32-bit numbers, lowest byte first."""
    @F.arrow_udf("binary")
    def write(ids: pa.Array) -> pa.Array:
        return pa.array((None if row is None else row.astype("<u4").tobytes() for row in _rows(ids)), pa.binary())
    return write
