"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and a binary n-gram classifier predicts each bit. The
codeword nearest to the predictions wins, where each bit's loss depends on how sure its
classifier is. A few wrong bits are outvoted by the others. When the second-best codeword is
nearly as close, the text is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.llm import ngrams
from staryard.llm.words import text_slices

UNKNOWN = "und"
FOUND = {"lang_pred": T.StringType, "score": T.DoubleType, "ambiguous": T.BooleanType}


def codewords(count: int) -> np.ndarray:
    """A row of bits for each of ``count`` classes, far apart from each other.

    Up to 5 classes get all different splits of the classes in two; more get random splits,
    about ten for each doubling of the classes, the best of several draws.
    """
    if count <= 5:
        splits = [(1, *rest) for rest in itertools.product((0, 1), repeat=max(0, count - 1)) if not all(rest)]
        return np.array(splits or [(1,) * count], dtype=np.int8).T
    random = np.random.default_rng(3)
    draws = [random.integers(0, 2, (count, math.ceil(10 * math.log2(count))), dtype=np.int8) for _ in range(50)]
    return max(draws, key=lambda code: min((a != b).sum() for a, b in itertools.combinations(code, 2)))


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of margins: the nearest codeword, its probability, and that of the next one."""
    signs = code.T * 2.0 - 1
    losses = np.stack([np.logaddexp(0, -margins * signs[:, k]).sum(axis=1) for k in range(code.shape[0])], axis=1)
    # Every pair of codewords differs in about half of the bits, which vote on the same question.
    shares = np.exp(-(losses - losses.min(axis=1, keepdims=True)) / max(1.0, code.shape[1] / 2))
    shares /= shares.sum(axis=1, keepdims=True)
    order = np.sort(shares, axis=1)
    return shares.argmax(axis=1), order[:, -1], order[:, -2] if shares.shape[1] > 1 else np.zeros(len(shares))


def _predictor(model: object, languages: list[str], code: np.ndarray, ambiguity: float, text_column: str) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column):
                texts = part.column(text_column)
                best, score, second = decode(ngrams.margins(texts, model.value, ngrams.LETTERS_ONLY), code)
                known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                names = np.where(known, np.array(languages, dtype=object)[best], UNKNOWN)
                found = [pa.array(names.tolist(), pa.string()), pa.array(np.where(known, score, 0.0)),
                         pa.array(known & (score - second < ambiguity))]
                yield pa.record_batch([*part.columns, *found], names=[*part.schema.names, *FOUND])
    return predict


def identify_languages(documents: DataFrame, labelled: DataFrame, text_column: str = "text", per_language: int = 500,
                       ambiguity: float = 0.1) -> DataFrame:
    """Predict the language of every whole text.

    ``labelled`` has the columns ``id``, ``text`` and ``label`` (the language); at most
    ``per_language`` of its rows for each language are used for training.

    Returns the input with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the next
    language is within ``ambiguity`` of the score) added; columns of these names are
    replaced. NULL texts and texts without letters are ``und`` with score 0, and so is
    everything when there are no labelled rows.
    """
    rows = documents.select(*[name for name in documents.columns if name.lower() not in FOUND])
    usable = labelled.where("id is not null and text is not null and label is not null")
    languages = sorted(row[0] for row in usable.select("label").distinct().collect())
    if not languages:
        return rows.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    code = codewords(len(languages))
    weights = ngrams.fit(ngrams.bounded_sample(usable, per_language), dict(zip(languages, code.astype(float))), ngrams.LETTERS_ONLY)
    model = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    schema = T.StructType(rows.schema.fields + [T.StructField(name, kind()) for name, kind in FOUND.items()])
    return rows.mapInArrow(_predictor(model, languages, code, ambiguity, text_column), schema)
