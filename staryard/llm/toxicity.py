"""Toxic texts, by abusive terms that may be misspelled and the words around them.

The lexicon is learned from labelled texts: words, and beginnings of words, that toxic texts
use far more often than others. Its terms form a trie. Levenshtein automata for all terms
run over that trie at once, so one pass over a word tells which term it is, or misspells.
Words around a match show whether the term is used or only quoted. A small logistic model
turns the counts of both into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staryard.llm.near_duplicates import min_samples, shingle_sets
from staryard.llm.ngrams import bounded_sample

SHORTEST, LONGEST = 4, 14  # characters of a term that stands for all words that begin so
SHORTEST_WORD = 2  # characters of a term that is a whole word; those may have any length
LEAST_ODDS = 3.0  # natural logarithm of how much more often toxic texts have a term
LEAST_EVIDENCE = 24.0  # log-likelihood ratio against chance; of a million words, about one gets there by chance
CONTEXT = 40  # characters on each side of a match
CACHED_WORDS = 300_000

_WORD = re.compile(r"[^\W_]+")
_REPORTED = re.compile(r"\b(?:said|says|called|calls|wrote|quote|quoted|word|term|insult|sagte|nannte|Wort|dijo|palabra|dit|mot)\b")
_OPEN, _CLOSE = re.compile(r"""["“„«‘](?=[^"”“»’]*$)"""), re.compile(r"""["”“»’]""")


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or how words begin."""

    text: str
    whole: bool

    @property
    def edits(self) -> int:
        """How many letters a misspelling may have wrong."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 else 2


@dataclass
class LexiconAutomaton:
    """The Levenshtein automata of all terms, run over their trie and made deterministic on the way.

    A state maps trie nodes to the fewest edits that lead there. States and their steps are
    kept, so most words take one lookup for each letter.
    """

    terms: list[Term]
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    term_at: dict[int, Term] = field(default_factory=dict)
    allowed: list[int] = field(default_factory=lambda: [0])
    states: dict[frozenset, dict] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = 0
            self.allowed[0] = max(self.allowed[0], term.edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], term.edits)
            self.term_at[node] = term
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> dict:
        """The state of these nodes and all that skipping letters of terms leads to."""
        waiting = list(nodes)
        for node in waiting:
            for child in self.children[node].values():
                if nodes[node] < self.allowed[child] and nodes[node] + 1 < nodes.get(child, 99):
                    nodes[child] = nodes[node] + 1
                    waiting.append(child)
        key = frozenset(nodes.items())
        if key not in self.states:
            ends = [(edits, -len(self.term_at[n].text), self.term_at[n].text) for n, edits in nodes.items()
                    if n in self.term_at and edits <= self.term_at[n].edits]
            begun = [end for n, edits in nodes.items() if n in self.term_at and not self.term_at[n].whole
                     for end in [(edits, -len(self.term_at[n].text), self.term_at[n].text)] if edits <= self.term_at[n].edits]
            self.states[key] = {"": (nodes, min(ends, default=None), min(begun, default=None))}
        return self.states[key]

    def _step(self, nodes: dict[int, int], letter: str) -> dict | None:
        reached: dict[int, int] = {}
        for node, edits in nodes.items():
            if edits < self.allowed[node]:
                reached[node] = min(reached.get(node, 99), edits + 1)
            for other, child in self.children[node].items():
                cost = edits + (other != letter)
                if cost <= self.allowed[child]:
                    reached[child] = min(reached.get(child, 99), cost)
        return self._state(reached) if reached else None

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its number of edits, or None."""
        state, best = self.start, None
        for letter in word:
            if letter in state:
                state = state[letter]
            else:
                following = self._step(state[""][0], letter)
                state[letter] = following
                state = following
            if state is None:
                break
            begun = state[""][2]
            if begun is not None and (best is None or begun < best):
                best = begun
        else:
            end = state[""][1]
            if end is not None and (best is None or end < best):
                best = end
        return None if best is None else (best[2], best[0])


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a term stands in quotation marks, or next to a word that reports speech."""
    before, after = text[max(0, start - CONTEXT):start].rpartition("\n")[2], text[end:end + CONTEXT].partition("\n")[0]
    return bool(_OPEN.search(before) and _CLOSE.search(after)) or bool(_REPORTED.search(before) or _REPORTED.search(after))


def _features(texts: pa.Array, automaton: LexiconAutomaton, innocent: frozenset[str]) -> np.ndarray:
    """For each text, logarithmic counts of terms used as spelled, of misspelled ones and of quoted ones."""
    known: dict[str, tuple[str, int] | None] = {}
    out = np.zeros((len(texts), 3))
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        words = _WORD.findall(text.lower())
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = None if word in innocent else automaton.match(word)
        if any(map(known.__getitem__, words)):
            for place in _WORD.finditer(text):
                found = known.get(place[0].lower())
                if found:
                    out[row, 2 if quoted(text, *place.span()) else 1 if found[1] else 0] += 1
    return np.log1p(out)


def _sample_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = [min_samples(shingles)[:8].tolist() for shingles in shingle_sets(batch.column("text"), 5)]
        yield pa.record_batch([batch.column("id"), pa.array(least, pa.list_(pa.int64()))], names=["id", "least"])


def without_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near copies, so that the words of a much-copied text don't count as many.

    Texts that share one of eight minimum shingle hashes count as copies.
    """
    hashes = sample.select(F.col("id").cast("string").alias("id"), "text").mapInArrow(_sample_hashes, "id string, least array<long>")
    places = hashes.select("id", F.posexplode("least").alias("place", "least"))
    first = places.groupBy("place", "least").agg(F.min("id").alias("first"))
    copies = places.join(first, ["place", "least"]).where("id != first").select(F.col("id").alias("copy")).distinct()
    return sample.join(copies, F.col("id").cast("string") == F.col("copy"), "left_anti")


def learn_lexicon(sample: DataFrame) -> tuple[list[Term], frozenset[str]]:
    """Terms that mark toxic texts, and ordinary words that only look like misspelled terms.

    ``sample`` has ``text`` and ``label`` ('1' toxic, '0' not) and is bounded; so are the
    counts collected here.
    """
    toxic, clean = (F.sum((F.col("label") == label).cast("int")) for label in ("1", "0"))
    sizes = sample.agg(toxic, clean).first()
    if not sizes[0] or not sizes[1]:
        return [], frozenset()
    words = (sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))).alias("word"))
             .groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))).cache()
    size = F.length("word")
    begins = F.when(size >= SHORTEST, F.sequence(F.lit(SHORTEST), F.least(size, F.lit(LONGEST)))).otherwise(F.array().cast("array<int>"))
    parts = words.where(size >= SHORTEST_WORD).select(
        F.explode(F.transform(F.array_union(begins, F.array(size)), lambda n: F.struct(F.substring("word", F.lit(1), n).alias("term"), (size == n).alias("ends")))).alias("t"),
        "toxic", "clean")
    odds = F.log((F.col("toxic") + 0.5) / sizes[0]) - F.log((F.col("clean") + 0.5) / sizes[1])
    share = sizes[0] / (sizes[0] + sizes[1])
    evidence = 2 * sum((F.coalesce(F.col(side) * F.log(F.nullif(F.col(side), F.lit(0)) / ((F.col("toxic") + F.col("clean")) * part)), F.lit(0.0))
                        for side, part in (("toxic", share), ("clean", 1 - share))), F.lit(0.0))
    found = {row.term: row for row in parts.groupBy("t.term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum(F.when(F.col("t.ends"), F.col("toxic")).otherwise(0)).alias("whole"))
        .where((odds >= LEAST_ODDS) & (evidence >= LEAST_EVIDENCE)).collect()}
    terms = [Term(term, True) for term in found if not SHORTEST <= len(term) <= LONGEST]
    found = {term: row for term, row in found.items() if SHORTEST <= len(term) <= LONGEST}
    following: dict[str, list[str]] = {}
    for term in found:
        following.setdefault(term[:-1], []).append(term)
    for term in (term for term in found if term[:-1] not in found):
        # Extend a beginning as long as nearly all of its words go on in the same way.
        while longer := next((t for t in following.get(term, []) if found[t].toxic >= 0.9 * found[term].toxic), None):
            term = longer
        terms.append(Term(term, found[term].whole >= 0.9 * found[term].toxic))
    automaton = LexiconAutomaton(terms)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [(found := automaton.match(word)) is not None and found[1] > 0 for word in batch.column("word").to_pylist()]
            yield batch.select(["word"]).filter(pa.array(hits, pa.bool_()))
    innocent = words.where(odds < 1).select("word").mapInArrow(alike, "word string").collect()
    words.unpersist()
    return terms, frozenset(row.word for row in innocent)


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a light penalty, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([0.1] * features.shape[1] + [1e-3])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - labels) + penalty @ weights
        weights -= np.linalg.solve((inputs * (guess * (1 - guess))[:, None]).T @ inputs + penalty, slope)
    return weights


def _scorer(model: object, with_label: bool) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, innocent, weights = model.value
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            features = _features(batch.column("text"), automaton, innocent)
            if with_label:
                yield pa.record_batch([batch.column("label"), *(pa.array(column) for column in features.T)], names=["label", "f0", "f1", "f2"])
            else:
                scores = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
                yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])
    return score


def toxicity_scores(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    per_label: int = 4000) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is more likely toxic).

    ``labelled`` has the columns ``id``, ``text`` and ``label`` ('1' toxic, '0' not); at most
    ``per_label`` rows of each are used for training. NULL and empty texts get the score of
    a text without any term. Without labelled rows of both kinds every score is 0.
    """
    sample = without_copies(bounded_sample(labelled, per_label)).select("text", "label").cache()
    spark = documents.sparkSession
    terms, innocent = learn_lexicon(sample)
    weights = np.array([0.0, 0.0, 0.0, -math.inf])
    if terms:
        features = sample.mapInArrow(_scorer(spark.sparkContext.broadcast((terms, innocent, None)), True),
                                     "label string, f0 double, f1 double, f2 double").toPandas()
        weights = _fit(features[["f0", "f1", "f2"]].to_numpy(), (features["label"] == "1").to_numpy(dtype=float))
    sample.unpersist()
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    if not terms:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    return rows.mapInArrow(_scorer(spark.sparkContext.broadcast((terms, innocent, weights)), False), "doc_id long, score double")
