"""SentencePiece encoding with distinct sampled segmentations, and exact decoding.

A text's pieces form a lattice; every path through it is a segmentation.  Paths get
Gumbel-perturbed log probabilities, and a best-first search over sets of paths returns
the highest of them, which is sampling without replacement.  Along a path, each choice
leaves a set of other paths whose best perturbed score is drawn as a truncated Gumbel;
the best such set is opened next.  The score of the best set left over gives every
sample's inclusion probability.

Pieces are weighted by their rank in the vocabulary (Zipf's law), so no counts are
needed.  All draws come from hashes of the row's seed: the same row always gives the
same samples, on any executor.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobstream.llm.settings import prepare_corpus
from jobstream.llm.words import mix, length_slices, range_hashes
from jobstream.session import load

_BLANK = "▁"  # how pieces write a space
_LITERAL = 0xDC00  # stands for that very character in a text; no valid text holds it
_LONGEST_UNIT = 4096  # longer words are segmented in parts
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STRIDE = np.uint64(0xD1342543DE82EF95)  # odd, and apart from multiples of the step


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, ends excluded, from 64-bit seeds."""
    return ((mix(seeds) >> np.uint64(12)) + 0.5) * 2.0 ** -52


class Vocabulary:
    """Pieces of a SentencePiece model with their weights, and a table of all prefixes of pieces.

    ``smoothing`` scales the log weights: the smaller, the more the samples vary.
    """

    def __init__(self, path: str, smoothing: float = 0.5):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes_ = [i for i in range(size) if model.is_byte(i)]
        if len(self.bytes_) != 256:
            raise ValueError("the model has no byte pieces, so it can't write every text")
        weights = -np.log(np.arange(size) + 2.7)
        self.weights = smoothing * (weights - np.log(np.exp(weights).sum()))
        decoded = [b"" if special[i] else model.id_to_piece(i).replace(_BLANK, " ").encode() for i in range(size)]
        prefixes: dict[str, int] = {}
        for i in range(size):
            if not special[i] and not model.is_byte(i):
                piece = model.id_to_piece(i)
                for n in range(1, len(piece)):
                    prefixes.setdefault(piece[:n], -1)
                prefixes[piece] = i
        for value, i in enumerate(self.bytes_):
            decoded[i] = bytes([value])
        self.decoded = pa.array(decoded, pa.binary())
        self.longest = max(map(len, prefixes))
        keys = np.zeros(len(prefixes), np.uint64)
        for k, prefix in enumerate(prefixes):
            for c in prefix:
                keys[k] = self.longer(keys[k:k + 1], np.array([ord(c)]))[0]
        order = np.argsort(keys)
        self.keys, self.found = keys[order], np.array(list(prefixes.values()))[order]
        self.slots = np.searchsorted(self.keys >> np.uint64(46), np.arange((1 << 18) + 1))

    @staticmethod
    def longer(keys: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Keys of strings with one more character."""
        return mix(keys * _STEP + chars.astype(np.uint64) + np.uint64(1))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """For each key the piece, -1 for a mere prefix of one, or -2."""
        slot = keys >> np.uint64(46)
        at, end = self.slots[slot], self.slots[slot + np.uint64(1)]
        out = np.full(len(keys), -2)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            hit = self.keys[at[open_]] == keys[open_]
            out[open_[hit]] = self.found[at[open_[hit]]]
            at[open_] += 1
            open_ = open_[~hit & (at[open_] < end[open_])]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that piece ids write; inverse of every segmentation made here."""
        return self.decoded.take(pa.array(ids)).buffers()[2].to_pybytes()[1:] if len(ids) else b""


def split_units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts where no piece can span: before blanks and around line breaks.

    Returns the characters of all texts, where units start (and the end), and the first
    unit of each text (and the end).  Each text that isn't empty gets a blank in front,
    as the pieces of its first word expect.
    """
    joined = "".join(" " + t for t in texts if t)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars == ord(_BLANK), _LITERAL, np.where(chars == 32, ord(_BLANK), chars)).astype(np.uint32)
    begins = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
    blank, line = chars == ord(_BLANK), chars == 10
    cut = np.zeros(len(chars) + 1, bool)
    cut[:-1] = line | blank
    cut[1:-1] &= line[1:] | ~blank[:-1]
    cut[1:] |= line
    cut[begins] = True
    starts = np.flatnonzero(cut)
    long = np.flatnonzero(np.diff(starts) > _LONGEST_UNIT)
    if len(long):
        more = [np.arange(starts[i], starts[i + 1], _LONGEST_UNIT) for i in long]
        starts = np.union1d(starts, np.concatenate(more))
    return chars, starts, np.searchsorted(starts, begins)


class Lattice:
    """Lattices of distinct units (words with the blanks before them) as one edge table.

    Nodes are places in the joined units.  ``chance`` is the log probability of an edge
    given its node, with every path to the unit's end taken into account.
    """

    def __init__(self, vocabulary: Vocabulary, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes + 1) - 1
        self.first = ends - sizes
        chars = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint32)
        self.last = np.zeros(len(chars), bool)
        self.last[ends] = True
        within = np.flatnonzero(~self.last)
        chars[within] = text[np.repeat(starts - self.first, sizes) + within]
        at = np.flatnonzero(~self.last)
        keys, parts, single = np.zeros(len(at), np.uint64), [], np.zeros(len(chars), bool)
        for length in range(1, vocabulary.longest + 1):
            keys = vocabulary.longer(keys, chars[at + length - 1])
            piece = vocabulary.look_up(keys)
            whole = piece >= 0
            parts.append((at[whole], at[whole] + length, piece[whole]))
            if length == 1:
                single[at[whole]] = True
            going = (piece > -2) & ~self.last[at + length]
            at, keys = at[going], keys[going]
        # A character without a piece of its own is written byte by byte.
        unknown = np.flatnonzero(~single & ~self.last)
        codes, which = np.unique(chars[unknown], return_inverse=True)
        spelt = [[vocabulary.bytes_[b] for b in (_BLANK if c == _LITERAL else chr(c)).encode("utf-8", "replace")]
                 for c in codes]
        n = self.plain = len(vocabulary.weights)  # symbols below it are pieces, the others spelt characters
        parts.append((unknown, unknown + 1, np.array([b[0] if len(b) == 1 else n + i for i, b in enumerate(spelt)], np.int64)[which]))
        # By node, longest piece first: that is the likeliest, so draws find it at once.
        node, to, symbol = (np.concatenate(x).astype(np.int32) for x in zip(*parts[::-1]))
        del parts, at, keys
        order = np.argsort(node, kind="stable")
        self.node, self.to, self.symbol = node[order], to[order], symbol[order]
        del node, to, symbol, order
        lengths = np.array([*map(len, spelt)], np.int64)
        self.written = np.concatenate([np.arange(n), *map(np.array, spelt)]).astype(np.int32)
        self.starts = np.concatenate((np.arange(n), n + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((np.ones(n, np.int64), lengths))
        weight = np.concatenate((vocabulary.weights, [vocabulary.weights[s].sum() for s in spelt]))

        # Total weight of the paths from each node, for nodes ever further from their unit's end.
        self.more = np.append(self.node[1:] == self.node[:-1], False)  # whether the next edge has the same node
        heads = np.flatnonzero(~np.append(False, self.more[:-1])) if len(self.node) else np.empty(0, np.int64)
        degree = np.diff(np.append(heads, len(self.node)))
        self.head = np.zeros(len(chars), np.int64)
        self.head[self.node[heads]] = heads
        value, total = weight[self.symbol], np.zeros(len(chars))
        left = (np.repeat(ends, sizes) - within).astype(np.uint16)
        nearest = np.argsort(left, kind="stable")
        bounds = np.cumsum(np.bincount(left))
        for a, b in zip(bounds, bounds[1:]):
            nodes = nearest[a:b]
            count = degree[nodes]
            first = np.cumsum(count) - count
            edges = np.repeat(heads[nodes] - first, count) + np.arange(first[-1] + count[-1])
            total[within[nodes]] = np.logaddexp.reduceat(value[edges] + total[self.to[edges]], first)
        self.chance = np.minimum(value + total[self.to] - total[self.node], 0)
        self.share = np.exp(self.chance)
        # Log probability of leaving a node by another edge; none is left beside a sure edge.
        self.others = np.log1p(-self.share, where=self.share < 1 - 1e-9, out=np.full(len(self.share), -np.inf))

    def finish(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from nodes to the ends of their units: all edges, and where each path starts."""
        open_, steps = np.flatnonzero(~self.last[nodes]), []
        at, counts = nodes[open_], np.zeros(len(nodes) + 1, np.int64)
        while len(open_):
            draw = _uniform(seeds[open_] + np.uint64((len(steps) + 1) * int(_STEP) % (1 << 64)))
            edge = self.head[at]
            missed = np.flatnonzero((draw > self.share[edge]) & self.more[edge])
            while len(missed):
                draw[missed] -= self.share[edge[missed]]
                edge[missed] += 1
                missed = missed[(draw[missed] > self.share[edge[missed]]) & self.more[edge[missed]]]
            steps.append((open_, edge))
            counts[open_ + 1] += 1
            at = self.to[edge]
            going = ~self.last[at]
            open_, at = open_[going], at[going]
        starts = np.cumsum(counts)
        edges = np.empty(starts[-1], np.int64)
        for i, (path, edge) in enumerate(steps):
            edges[starts[path] + i] = edge
        return edges, starts

    def spell(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids that a path writes."""
        symbols = self.symbol[edges]
        if symbols.max(initial=0) < self.plain:
            return symbols
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        return self.written[np.repeat(self.starts[symbols] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class _Search:
    """Best-first search over the segmentations of one text."""

    def __init__(self, lattice: Lattice, units: np.ndarray, seeds: np.ndarray, samples: int):
        self.lattice, self.nodes, self.first_seeds, self.samples = lattice, lattice.first[units], seeds, samples
        self.paths: list[tuple[np.ndarray, np.ndarray]] = []
        self.queue: list[tuple[float, int, int, tuple[int, ...]]] = []
        self.opened = (-np.log(-np.log(_uniform(seeds[-1:])[0])), 0, ())  # score, choice, edges left out
        self.kept = (np.empty(0, np.int64), np.zeros(1, np.int64))

    def seeds(self, count: int, use: int) -> np.ndarray:
        """Seeds of the draws for one use (0 to 2), given the number of paths found so far."""
        return self.first_seeds[3 * len(self.paths) + use] + np.arange(count, dtype=np.uint64) * _STRIDE

    def add(self, edges: np.ndarray, starts: np.ndarray) -> None:
        """Take in a whole path, and queue the sets of paths that leave it at each of its choices."""
        top, since, left_out = self.opened
        self.paths.append((edges, starts))
        chance = self.lattice.chance[edges]
        mass = self.lattice.others[edges] + np.cumsum(chance) - chance
        if left_out:
            left = 1 - self.lattice.share[[*left_out, edges[since]]].sum()
            mass[since] = chance[:since].sum() + np.log(left) if left > 1e-9 else -np.inf
        mass[:since] = -np.inf
        # Of sets this much less likely than another, none is ever drawn before it.
        some = np.flatnonzero(mass > max(mass.max(initial=-np.inf) - 60, -1e300))
        mass = mass[some]
        score = mass - np.log(np.exp(mass - top) - np.log(_uniform(self.seeds(len(some), 0))))
        best = np.argpartition(-score, self.samples)[:self.samples + 1] if len(some) > self.samples else range(len(some))
        for i in best:
            choice = int(some[i])
            out = (*left_out, int(edges[choice])) if choice == since else (int(edges[choice]),)
            heapq.heappush(self.queue, (-float(score[i]), len(self.paths) - 1, choice, out))

    def open_next(self) -> np.ndarray | None:
        """Take the best set of paths; the nodes from which its best path is still to be finished."""
        if not self.queue:
            return None
        score, path, choice, left_out = heapq.heappop(self.queue)
        self.opened = -score, choice, left_out
        edges, starts = self.paths[path]
        table = self.lattice
        node = table.node[edges[choice]]
        options = np.arange(table.head[node], np.searchsorted(table.node, node, side="right"))
        options = np.delete(options, np.array(left_out) - table.head[node])
        share = np.cumsum(np.exp(table.chance[options]))
        draw = _uniform(self.seeds(1, 1))[0]
        edge = options[min(np.searchsorted(share, draw * share[-1], side="right"), len(options) - 1)]
        unit = int(np.searchsorted(starts, choice, side="right")) - 1
        self.kept = np.append(edges[:choice], edge), starts[:unit + 1]
        return np.concatenate(([table.to[edge]], self.nodes[unit + 1:]))

    def join(self, edges: np.ndarray, starts: np.ndarray) -> None:
        kept, before = self.kept
        self.add(np.concatenate((kept, edges)), np.concatenate((before, len(kept) + starts[1:])))

    def results(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Piece ids, log probability and inclusion probability of every sample."""
        bound = -self.queue[0][0] if self.queue and len(self.paths) >= self.samples else -np.inf
        for edges, _ in self.paths:
            log_p = float(self.lattice.chance[edges].sum())
            included = -np.expm1(-np.exp(min(log_p - bound, 700.0))) if bound > -np.inf else 1.0
            yield self.lattice.spell(edges), log_p, float(included)


def sample_segmentations(vocabulary: Vocabulary, texts: list[str | None], seeds: list[int],
                         samples: int = 2) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations, best perturbed score first.

    Each has its piece ids, its log probability and the probability that it is among the
    samples.  A null or empty text has one segmentation, without pieces.
    """
    chars, starts, owner = split_units(texts)
    _, first, which = np.unique(range_hashes(chars, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
    lattice = Lattice(vocabulary, chars, starts[first], np.diff(starts)[first])
    uses = np.arange(1, 3 * samples + 5, dtype=np.uint64) * _STEP
    own_seeds = mix(mix(np.array([seed % (1 << 64) for seed in seeds], np.uint64))[:, None] + uses)
    searches = [_Search(lattice, which[a:b], own, samples) for a, b, own in zip(owner, owner[1:], own_seeds)]
    todo = [(s, s.nodes) for s in searches]
    for n in range(samples):
        if n:
            todo = [(s, nodes) for s in searches if len(s.paths) == n and (nodes := s.open_next()) is not None]
        if not todo:
            break
        edges, starts = lattice.finish(np.concatenate([nodes for _, nodes in todo]),
                                       np.concatenate([s.seeds(len(nodes), 2) for s, nodes in todo]))
        at = 0
        for search, nodes in todo:
            own = starts[at:at + len(nodes) + 1]
            (search.join if n else search.add)(edges[own[0]:own[-1]], own - own[0])
            at += len(nodes)
    return [list(s.results()) for s in searches]


def encode_documents(docs: DataFrame, model_path: str, samples: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sampled segmentations of every document, one row per sample.

    Columns: doc_id, sample (from 0), pieces, log_probability, inclusion (the probability
    that the segmentation is among the samples) and exact (the pieces decode to the
    text).  A text with fewer segmentations than ``samples`` has fewer rows; a null or
    empty text has one row without pieces.  Rows that repeat an id and text repeat their
    samples.
    """
    vocabulary = Vocabulary(model_path)
    names = ["doc_id", "sample", "pieces", "log_probability", "inclusion", "exact"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column(1).to_pylist()
            for a, b in length_slices(batch.column(2), 1 << 21):
                texts = batch.column(2).slice(a, b - a).to_pylist()
                rows = [(i, n, *sample) for i, found in
                        enumerate(sample_segmentations(vocabulary, texts, seeds[a:b], samples))
                        for n, sample in enumerate(found)]
                text, number, pieces, log_p, included = zip(*rows)
                ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                exact = [vocabulary.decode(p) == (texts[t] or "").encode() for t, p in zip(text, pieces)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(text)), pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))),
                     pa.array(log_p), pa.array(included), pa.array(exact)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col).alias("seed"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, sample int, pieces array<int>, log_probability double, "
                                "inclusion double, exact boolean")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    prepare_corpus(spark)
    return encode_documents(load(spark, data_dir, "documents"), default_model())
