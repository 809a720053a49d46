"""Secrets in documents: fixed patterns, and formats learnt from what the patterns find.

The formats of known credentials (their characters reduced to classes) go into a prefix
tree with counts.  States whose next characters and endings agree within statistical
bounds are merged, which generalises the tree to a probabilistic automaton.  Two more
automata learn ordinary long tokens: words and plain numbers.  Every other long token is then scored by how much
likelier its format is as a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize

KINDS = ("assign", "access", "hex")
ORDINARY = ("word", "number")
LEARNT = "format"
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CLASSES = {c: "A" if chr(c).isupper() else "a" if chr(c).isalpha() else "0" if chr(c).isdigit() else chr(c)
            for c in range(33, 127)}


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, credential) of the fixed patterns, in order of start, then kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, known: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """(start, end, token) of long tokens outside the known secrets."""
    spans, i, reach = known, 0, 0
    for m in _TOKEN.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        if m.start() >= reach:
            yield m.start(), m.end(), m[0]


def ordinary_kind(token: str) -> str | None:
    """A token that doesn't mix letters and digits is a word or a number, whatever joins its parts."""
    letters, digits = any(map(str.isalpha, token)), any(map(str.isdigit, token))
    return None if letters == digits else ORDINARY[digits]


def token_format(token: str) -> str:
    """Letters and digits reduced to their class."""
    return token.translate(_CLASSES)


class Automaton:
    """A probabilistic automaton inferred from counted strings by merging compatible states."""

    def __init__(self, strings: dict[str, int], doubt: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[Counter] = [Counter()]
        self.bound = math.sqrt(0.5 * math.log(2 / doubt))
        self.symbols = len({c for s in strings for c in s}) + 1
        for text, count in sorted(strings.items()):
            state = 0
            for c in text:
                self.passed[state][c] += count
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.passed.append(Counter())
                state = self.next[state][c]
            self.passed[state][""] += count
        self._merge_states()

    def _merge_states(self) -> None:
        settled, queue = [0], [(0, c) for c in sorted(self.next[0])]
        while queue:
            parent, c = queue.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
                queue += [(state, d) for d in sorted(self.next[state])]
            else:
                self.next[parent][c] = same
                self._fold(same, state)
                queue += [(s, d) for s in settled for d in sorted(self.next[s]) if self.next[s][d] not in settled]
                queue = list(dict.fromkeys(queue))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether endings and next characters of two states, and of what follows them, may have equal chances."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a].total(), self.passed[b].total()
            if n and m:
                width = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(self.passed[a][c] / n - self.passed[b][c] / m) > width
                       for c in self.passed[a].keys() | self.passed[b].keys()):
                    return False
            pairs += [(self.next[a][c], to) for c, to in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.passed[into].update(self.passed[state])
            for c, to in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], to))
                else:
                    self.next[into][c] = to

    def log_likelihood(self, text: str) -> float:
        """Log probability of a string; characters unseen in a state get a small share."""
        state, total = 0, 0.0
        for c in (*text, ""):
            seen = self.passed[state] if state is not None else Counter()
            total += math.log((seen[c] + 0.1) / (seen.total() + 0.1 * (self.symbols + 1)))
            state = self.next[state].get(c) if state is not None else None
        return total


class FormatModel:
    """Automata of credentials, by kind, and of ordinary tokens."""

    def __init__(self, credentials: dict[str, dict[str, int]], ordinary: dict[str, dict[str, int]]):
        self.credentials = [Automaton(strings) for _, strings in sorted(credentials.items()) if strings]
        self.ordinary = [Automaton(strings) for _, strings in sorted(ordinary.items()) if strings] or [Automaton({})]
        self.known: dict[str, float] = {}

    def score(self, token: str) -> float:
        """Log likelihood of the token's format as a credential over that as an ordinary token."""
        form = token_format(token)
        if form not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            best = max((a.log_likelihood(form) for a in self.credentials), default=-math.inf)
            self.known[form] = best - max(a.log_likelihood(form) for a in self.ordinary)
        return self.known[form]


def learn_formats(docs: DataFrame, sample_docs: int = 20_000, formats: int = 400, longest: int = 512) -> FormatModel:
    """Learn at most ``formats`` formats a kind, the most frequent and of equals a choice by hash.

    Credentials are what the fixed patterns find in all documents; ordinary tokens are long
    words and plain numbers, from about ``sample_docs`` documents picked by hash.  Strings of
    more than ``longest`` characters aren't learnt from, though they are scored.  A corpus
    without credentials gives a model that finds nothing.
    """
    rows = docs.count()
    share = min(1.0, sample_docs / max(rows, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, picked in zip(*(c.to_pylist() for c in batch.columns)):
                known = known_secrets(text or "")
                seen.update((KINDS[k], token_format(secret)) for _, k, _, secret in known)
                if picked:
                    seen.update((kind, token_format(t)) for _, _, t in other_tokens(text or "", known)
                                if (kind := ordinary_kind(t)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in seen], pa.string()), pa.array([f for _, f in seen], pa.string()),
                 pa.array(list(seen.values()), pa.int64())], names=["kind", "format", "n"])

    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)
    counted = (docs.select("text", picked.alias("picked")).mapInArrow(run, "kind string, format string, n long").where(F.length("format") <= longest)
               .groupBy("kind", "format").agg(F.sum("n").alias("n")))
    counted = materialize(counted, docs.sparkSession, "secret-formats")
    learnt: dict[str, dict[str, int]] = {}
    for kind in (*ORDINARY, *KINDS):
        top = counted.where(F.col("kind") == kind).orderBy(F.desc("n"), F.xxhash64("format"), "format").limit(formats).collect()
        learnt[kind] = {r.format: r.n for r in top}
    return FormatModel({k: learnt[k] for k in KINDS}, {k: learnt[k] for k in ORDINARY})


def scan_documents(docs: DataFrame, model: FormatModel, least_score: float = 5.0) -> DataFrame:
    """Secrets of every document, one row each; a null text counts as empty.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the fixed patterns'
    spans), spans (all spans as kind:start:end, by start, then kind; ends excluded, in
    code points) and scores (of the learnt spans, in order).
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "scores"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {k: i for i, k in enumerate((*KINDS, LEARNT))}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = known_secrets(text)
                base = [(start, KINDS[k], end) for start, k, end, _ in known]
                scored = [(start, LEARNT, end, model.score(t)) for start, end, t in other_tokens(text, known)]
                scored = [s for s in scored if s[3] >= least_score]
                every = sorted(base + [s[:3] for s in scored], key=lambda s: (s[0], order[s[1]]))
                write = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
                count = Counter(k for _, k, _ in base)
                rows.append((*(count[k] for k in KINDS), hashlib.sha256(write(base).encode()).hexdigest(),
                             write(every), [s[3] for s in scored]))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
             "scores array<double>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by formats learnt from the corpus."""
    prepare_corpus(spark)
    docs = load(spark, data_dir, "documents")
    return scan_documents(docs, learn_formats(docs))
