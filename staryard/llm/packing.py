"""Packing tokenized documents into fixed-length training sequences.

Documents keep their order and are cut where it costs least: a cut at the end of a document
is free, one at the end of a sentence costs little, one inside a sentence costs more, and
every token of padding costs one. Dynamic programming over the possible cuts finds the
cheapest series of sequences. The best previous cut within reach comes from a monotone
queue, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_TOKEN = 1
SENTENCE_COST = 4
INNER_COST = 12
# Cuts inside long sentences are considered at every so many tokens.
INNER_STEP = 64
# Tokens that are planned at once; what the last sequence leaves open goes to the next plan.
PLAN_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


# Letters that tokenizers treat alike wherever they stand in a word.
_LETTERS = "".join(map(chr, (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
_PLAIN = re.compile(f"[{_LETTERS}]+").fullmatch
# Shows whether a tokenizer drops white space.
_SPACED = " The end,  and a word.\n\nÉté 12 \n"


class WordTokenizer:
    """Token ids of whole texts, made from the ids of their words.

    Where a tokenizer drops white space, a text's ids are those of its words in a row.
    Frequent words are then encoded once and looked up from there on. Words of plain letters
    go to the model directly, in the form that the tokenizer gives their letters. Tokenizers
    that keep white space encode each text as a whole.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        self.drops_space = self._whole(_SPACED) == [k for word in _SPACED.replace("\n", " ").split(" ") for k in self._whole(word)]
        self.letters = self._letter_forms()
        # Marks that are tokens of their own after a word.
        self.marks = {c: self._whole(c) for c in ".,;:!?" if self._whole(f"ab{c}") == self._whole("ab") + self._whole(c)}
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for ids in self._encode(["a.", "a!", "a?"]):
            self.ends_sentence[np.frombuffer(ids, dtype="<u4")[-1:]] = True

    def _letter_forms(self) -> dict[int, str] | None:
        """What each plain letter becomes before the model sees it; None if words aren't made of single letters."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or split is None:
            return None
        forms = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(normal.normalize_str(c))) for c in _LETTERS}
        words = [_LETTERS[k:k + 7] for k in range(0, len(_LETTERS), 3)]
        same = all([token.id for token in self.tokenizer.model.tokenize(word.translate(forms))]
                   == self._whole(word) for word in words)
        return forms if same else None

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> list[bytes]:
        forms, tokenize, marks = self.letters, self.tokenizer.model.tokenize, self.marks
        found = []
        for word in words:
            mark = marks.get(word[-1:])
            letters = word if mark is None else word[:-1]
            if forms and _PLAIN(letters):
                ids = [token.id for token in tokenize(letters.translate(forms))]
                found.append(array("I", ids if mark is None else ids + mark).tobytes())
            else:
                found.append(array("I", self._whole(word)).tobytes())
        return found

    def ids(self, text: str) -> np.ndarray:
        if not self.drops_space:
            return np.array(self._whole(text), dtype="<u4")
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        found = dict(zip(new, self._encode(new)))
        if len(self.known) < CACHED_WORDS:
            self.known |= found
            known = self.known
        else:  # the words met first are the frequent ones; they stay
            known = found | {word: self.known[word] for word in set(words).difference(found)}
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")


def plan_cuts(places: list[int], costs: list[int], size: int, finish: bool) -> list[int]:
    """Choose cuts from ``places`` (ascending, from 0) so that no two are over ``size`` apart.

    With ``finish`` the last cut is the last place; otherwise it is the cheapest one from
    which the rest fits into one more sequence.
    """
    best, before = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (best + place, index), ascending: the first is the cheapest in reach
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0][1]] < place - size:
            queue.popleft()
        value, before[i] = queue[0]
        best[i] = value + size - place + costs[i]
        value = best[i] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    last = len(places) - 1
    if not finish:
        near = next(i for i in range(last + 1) if places[i] >= places[-1] - size)
        last = min(range(near, last + 1), key=lambda i: (best[i], i))
    cuts = [last]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def _possible_cuts(documents: list[tuple[int | None, np.ndarray, int]], ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    places, costs, base = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)], 0
    for _, ids, _ in documents:
        cost = np.zeros(len(ids), dtype=np.int64)
        cost[INNER_STEP::INNER_STEP] = INNER_COST
        cost[1:][ends_sentence[ids[:-1]]] = SENTENCE_COST
        at = np.flatnonzero(cost)
        places += [at + base, np.array([len(ids) + base])]
        costs += [cost[at], np.zeros(1, dtype=np.int64)]
        base += len(ids)
    return np.concatenate(places).tolist(), np.concatenate(costs).tolist()


def _powers_of_two(low: int, high: int) -> list[int]:
    """Ends of pieces from ``low`` to ``high`` whose lengths are falling powers of two."""
    ends = []
    while low < high:
        low += 1 << ((high - low).bit_length() - 1)
        ends.append(low)
    return ends


def _packer(model: object, size: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(model.value)
        waiting: list[tuple[int | None, np.ndarray, int]] = []  # id, tokens still to pack, tokens packed
        sequence = TaskContext.get().partitionId() << 33

        def flush(finish: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            places, costs = _possible_cuts(waiting, tokenizer.ends_sentence)
            cuts = plan_cuts(places, costs, size, finish)
            if finish and cuts[-1] - cuts[-2] < size:
                # The last sequence: shorter ones without padding cost less than one padded sequence.
                short = _powers_of_two(cuts[-2], cuts[-1])
                if len(short) * INNER_COST < size - (cuts[-1] - cuts[-2]):
                    cuts[-1:] = short
            out, at, base, rest = [], 0, 0, []
            for doc_id, ids, packed in waiting:
                start, total = 0, len(ids) + packed
                while start < len(ids) and at + 1 < len(cuts):
                    end = min(len(ids), cuts[at + 1] - base)
                    out.append((doc_id, packed + start, end - start, zlib.crc32(ids[start:end].tobytes()), total,
                                sequence + at, base + start - cuts[at]))
                    start = end
                    at += base + end == cuts[at + 1]
                if start < len(ids):
                    rest.append((doc_id, ids[start:], packed + start))
                base += len(ids)
            waiting, sequence = rest, sequence + len(cuts) - 1
            return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*out)],
                                   names=[field.split()[0] for field in PIECES.split(", ")])

        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_TOKEN)).astype("<u4")
                waiting.append((doc_id, ids, 0))
                tokens += len(ids)
                if tokens >= PLAN_TOKENS:
                    yield flush(False)
                    tokens = sum(len(left[1]) for left in waiting)
        if waiting:
            yield flush(True)
    return pack


def pack_sequences(documents: DataFrame, tokenizer_file: str, size: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, a power of two.

    ``tokenizer_file`` is a tokenizer in JSON form; token 1 ends each document. Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. NULL and empty texts are
    one token. Rows that repeat an id are documents of their own.

    Each task packs its partition in order, so nothing is shuffled and no sequence spans two
    tasks. A partition's last tokens become sequences whose lengths are powers of two where
    that is cheaper than padding one sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_packer(model, size), PIECES)
