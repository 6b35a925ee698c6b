"""Secrets in source code, configuration and prose, by reading assignments.

Three plain patterns find keyword assignments, access keys and long hexadecimal strings.
On top of them, a small lexer reads name-literal pairs as they stand in source code and
configuration files, with or without quotes, follows names that stand for literals given elsewhere in the text, and
scores each literal by how sensitive the name is that receives it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_SEPARATOR = re.compile(r"=>|:=|[:=]")
_NAME = re.compile(r"[A-Za-z_].*", re.ASCII)
_NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_TYPE_BEGINS = re.compile(r"[\w.\[|, \t]*", re.ASCII)
# A quoted literal, perhaps in a bracket, on the next line or with a prefix, or a name. The last group is a name.
_TERM = re.compile(r"""[ \t]*+(?:(?:[(\[\\][ \t]*+)?(?:\r?\n[ \t]*+)?[bfruBFRU]{0,2}
    (?:"{3}((?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\.|'(?!''))*+)'{3}|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')
    |([A-Za-z_][\w.]{0,127})(?![\w(\[]))""", re.ASCII | re.VERBOSE | re.DOTALL)
_BLOCK = re.compile(r"[ \t]*+[|>][+-]?[ \t]*+\r?\n[ \t]++([^\r\n]+)")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.\-]*+)>([^<>]+)</", re.ASCII)
_BLANKS = re.compile(r"[ \t]*")
_PLUS = re.compile(r"[ \t]*+\+")
_VALUE_END = re.compile(r"[\s,;]|\Z")
_CALL = re.compile(r"[A-Za-z_][\w.]*+[(\[]", re.ASCII)
_CALL_END = re.compile(r"[)\]](?!\w)|[\s,;]|\Z", re.ASCII)
_NAME_ENDS_VALUE = re.compile(r"""["')\]}.:]*+(?:[\s,;]|\Z)""")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# Values that are filled in later: as a whole, or in parts that say nothing about the rest.
_PLACEHOLDER = re.compile(r"\$\w+|\$?\{{1,2}[^{}\r\n]*\}{1,2}|\$\([^()\s]*\)|%\(\w*\)s|%\w+%|<[^<>]*>", re.ASCII)
_FILLED_IN = re.compile(r"\$?\{{1,2}[^{}\r\n]*\}{1,2}|%\(\w*\)s", re.ASCII)
_MODEL = re.compile(r"(?i:example|changeme|placeholder|your[_-])")
_MODEL_OR_END = re.compile(_MODEL.pattern + r"|\Z")

# Entropy from which a value looks fully random.
ENOUGH_BITS = 32

# How strongly a word in a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.8, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.7, "key": 0.5, "private": 0.4,
             "access": 0.3, "api": 0.3, "encryption": 0.4, "signing": 0.4}


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1: its words' weights, added up."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in _PARTS.findall(name)))


@dataclass(eq=False)
class Constant:
    """What a name stands for: a literal in the text, or several constants in a row.

    ``letters`` counts the characters and ``bits`` is their entropy. Once there are
    ENOUGH_BITS, further characters aren't counted, since they can only add to it.
    """

    letters: Counter
    placeholder: bool
    span: tuple[int, int] | None = None
    parts: list[Constant] = field(default_factory=list)
    listed: bool = False
    bits: float = field(init=False)

    def __post_init__(self) -> None:
        size = self.letters.total()
        self.bits = -sum(n * math.log2(n / size) for n in self.letters.values())

    @classmethod
    def literal(cls, text: str, start: int, end: int) -> Constant:
        value = text[start:end]
        return cls(Counter(_FILLED_IN.sub("", value)), bool(_PLACEHOLDER.fullmatch(value) or _MODEL.search(value)), (start, end))

    @classmethod
    def unquoted(cls, text: str, start: int, end: int, placeholder: bool) -> Constant:
        """A literal without quotes. It can hold further signs, so no more of it is counted than is needed."""
        size = 64
        while (value := cls(Counter(text[start:min(end, start + size)]), placeholder, (start, end))).bits < ENOUGH_BITS and start + size < end:
            size *= 2
        return value

    @classmethod
    def joined(cls, parts: list[Constant]) -> Constant:
        most = max(parts, key=lambda part: part.bits)
        letters = most.letters if most.bits >= ENOUGH_BITS else sum((part.letters for part in parts), Counter())
        # A name that is added to itself again and again doubles its counts.
        letters = letters if max(letters.values(), default=0) < 1 << 40 else Counter({c: min(n, 1 << 40) for c, n in letters.items()})
        return cls(letters, any(part.placeholder for part in parts), parts=parts)

    def score(self) -> float:
        """How much the value looks like a secret, from 0 to 1."""
        return 0.0 if self.placeholder or self.letters.total() < 8 else min(1.0, self.bits / ENOUGH_BITS)

    def literals(self) -> Iterator[tuple[int, int]]:
        """Where the literals stand that this is made of; each literal is given once in all calls."""
        waiting = [self]
        while waiting:
            constant = waiting.pop()
            if not constant.listed:
                constant.listed = True
                waiting += constant.parts
                if constant.span:
                    yield constant.span


class Ahead:
    """Finds the next match of a pattern from a place on; for ascending places, the text is read once."""

    def __init__(self, pattern: re.Pattern, text: str) -> None:
        self.pattern, self.text, self.asked, self.found = pattern, text, 0, (-1, -1)

    def __call__(self, at: int) -> tuple[int, int]:
        if not self.asked <= at <= self.found[0]:
            self.asked, self.found = at, self.pattern.search(self.text, at).span()
        return self.found


class UnquotedValues:
    """Reads values without quotes, as in environment, YAML, INI and properties files."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.value_end, self.call_end, self.model = (
            Ahead(pattern, text) for pattern in (_VALUE_END, _CALL_END, _MODEL_OR_END))

    def is_call(self, start: int) -> bool:
        """Whether a call or subscript starts here. A bracket that the line never closes belongs to a plain value."""
        call = _CALL.match(self.text, start)
        if not call:
            return False
        end = self.call_end(call.end())[0]
        return end == call.end() or self.text[end:end + 1] not in ("", "\r", "\n")

    def read(self, start: int) -> Constant | None:
        """The value up to white space, comma, semicolon or line end; None if there is none, or a comparison."""
        end = self.value_end(start)[0]
        if end == start or self.text[start] == "=":
            return None
        low, high = self.model(start)
        whole = _PLACEHOLDER.match(self.text, start, end)
        return Constant.unquoted(self.text, start, end, low < high <= end or bool(whole and whole.end() == end))


def assignments(text: str) -> Iterator[tuple[str, int, list[tuple[str | None, int, int]]]]:
    """Names, where their values start, and the terms of these: literals as (None, start, end), names as (name, start, end)."""
    before, typed = 0, None  # the end of the last sign, and the name before it if it was a colon
    for sign in _SEPARATOR.finditer(text):
        end = sign.start()
        while end > before and text[end - 1] in " \t":
            end -= 1
        for _ in range(2):
            end -= end > before and text[end - 1] in "\"']"
        low = end
        while low > before and text[low - 1] in _NAME_LETTERS:
            low -= 1
        name = _NAME.match(text, low, end) or _NAME.search(text, low, end)
        known = name and name[0]
        if name and typed and sign[0] == "=" and _TYPE_BEGINS.fullmatch(text, before, name.start()):
            known = typed  # name: type = value
        before, typed = sign.end(), known if sign[0] == ":" else None
        if not known:
            continue
        at, terms = sign.end(), []
        start = _BLANKS.match(text, at).end()
        if sign[0] == ":" and (block := _BLOCK.match(text, at)):
            yield known, block.start(1), [(None, *block.span(1))]
            continue
        while term := _TERM.match(text, at):
            group = term.lastindex
            terms.append((term[5] if group == 5 else None, *term.span(group)))
            more = _PLUS.match(text, term.end())
            if not more:
                break
            at = more.end()
        yield known, start, terms


def named_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Literals that reach a sensitive name, directly or through other names: (start, end, name, score)."""
    constants: dict[str, Constant | None] = {}  # None: assigned, but not from a literal
    unquoted = UnquotedValues(text)
    for name, at, terms in assignments(text):
        parts = [Constant.literal(text, start, end) if other is None else constants.get(other) for other, start, end in terms]
        parts = [part for part in parts if part]
        if parts:
            value = Constant.joined(parts)
            if all(other for other, *_ in terms) and not value.score() and not _NAME_ENDS_VALUE.match(text, terms[0][2]):
                value = unquoted.read(at)  # a plain value that only starts like a known name
            constants[name] = value
        elif terms and terms[0][0] in constants:
            constants[name] = None
            continue
        elif unquoted.is_call(at):
            constants.setdefault(name, None)
            continue
        elif value := unquoted.read(at):
            # A short word after a colon is often no assignment, and hides no constant.
            if value.score() or name not in constants:
                constants[name] = value
        else:
            continue
        score = name_score(name) * value.score()
        if score >= 0.5:
            yield from ((*span, name, score) for span in value.literals())
    for element in _ELEMENT.finditer(text):
        score = name_score(element[1]) * Constant.literal(text, *element.span(2)).score()
        if score >= 0.5:
            yield *element.span(2), element[1], score


def find_spans(text: str | None) -> list[dict]:
    """All secret spans of one text, by start and kind; positions count code points, ends are exclusive."""
    if not text:
        return []
    found = [("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None, 1.0) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        found += [("assign", *m.span(), None, 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
        covered = sorted((start, end) for _, start, end, *_ in found)
        lows, reached = [low for low, _ in covered], list(accumulate((high for _, high in covered), max))
        for start, end, name, score in named_literals(text):
            before = bisect_left(lows, end)  # plain spans that start before the literal ends
            if not before or reached[before - 1] <= start:
                found.append(("literal", start, end, name, round(score, 4)))
    found.sort(key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), span)) for span in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("name", pa.string()), ("score", pa.float64())]))
    for batch in batches:
        spans = [find_spans(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def secret_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every text: ``doc_id`` and ``spans``, one row per input row.

    A span has its ``kind`` (see KINDS), ``start`` and ``end``, the ``name`` that received a
    literal, and a ``score``. NULL and empty texts have no spans; a NULL id stays NULL.
    Literals that a plain pattern found already aren't listed again.
    """
    return (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_scan, f"doc_id long, spans {SPANS}"))
