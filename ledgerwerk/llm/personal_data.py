"""Personal data in texts: stated patterns, and a skip-chain conditional random field.

The field labels words that hold a digit or an @. Neighbours share potentials, and so do
repeats of a word, however far apart: words with the same letters and digits are all linked
to one node that stands for them. Messages pass along all links, so what one repeat's
surroundings tell reaches all others in two steps, and a document's repeats get one label.
The weights are learnt from what the patterns find in a sample of documents and from the
same data written loosely (no plus sign, [at] for @), so the field also finds forms that
the patterns miss. Its spans are added where no pattern's span lies.

NULL texts count as empty and have no spans. Rows are searched on their own, so repeated
rows and other columns don't matter. Without data in the sample, nothing is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field learns from, those whose ids hash lowest: so many in which the
#: patterns find something, and so many of all.
SAMPLE = 3000
#: Probability from which a label counts.
CERTAIN = 0.95
MESSAGES, STEPS = 6, 300

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_SIGNS = re.compile(r"[^0-9A-Za-z]")
_DIGIT = re.compile("[0-9]")
_EDGES = ".,;:!?\"'*#%$&|<>"

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of the patterns' leftmost matches that don't overlap, by kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((0, start, last))
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _features(word: str) -> list[bool]:
    """What a word looks like."""
    n, bare = len(_DIGIT.findall(word)), word.strip(_EDGES)
    letters = any(c.isalpha() for c in word)
    return [
        True, "@" in word, "[at]" in word, letters, letters and "." in bare, bare[:1] == "+", "(" in bare or ")" in bare, "-" in bare,
        bare.count(".") == 3, n == 0, n == 1, 2 <= n <= 3, 4 <= n <= 6, 7 <= n <= 9, 10 <= n <= 12, 13 <= n <= 19, n > 19, n == len(bare), len(bare) > 30,
        13 <= n <= 19 and _luhn("".join(_DIGIT.findall(word))),
    ]


class Graph:
    """The words of some texts that the field labels, with both kinds of links. Behind the
    words come the nodes that stand for a text's repeats of a word; they look like nothing."""

    def __init__(self, texts: list[str]):
        spans, features, chain, repeats = [], [], [], []
        for number, text in enumerate(texts):
            seen: dict[str, list[int]] = {}
            for m in _WORD.finditer(text):
                node = len(spans)
                if node and spans[-1][0] == number and text[spans[-1][2] : m.start()].isspace():
                    chain.append((node - 1, node))
                key = _SIGNS.sub("", m[0]).lower()
                if len(key) >= 4:
                    seen.setdefault(key, []).append(node)
                spans.append((number, *m.span()))
                features.append(_features(m[0]))
            repeats += [nodes for nodes in seen.values() if len(nodes) > 1]
        self.spans = spans
        skips = [(node, len(spans) + k) for k, nodes in enumerate(repeats) for node in nodes]
        self.features = np.zeros((len(spans) + len(repeats), len(_features("0"))))
        self.features[: len(spans)] = np.array(features, float).reshape(len(spans), self.features.shape[1])
        self.links = [np.array(x, int).reshape(-1, 2) for x in (chain, skips)]


class Field:
    """Weights of features by label and of label pairs by kind of link; label 0 is none."""

    def __init__(self):
        self.unary, self.pairs = np.zeros((len(_features("0")), 5)), np.zeros((2, 5, 5))

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of words, and of the label pairs of links, by loopy messages."""
        base = total = graph.features @ self.unary
        ends = np.concatenate(graph.links)
        weight = np.repeat(self.pairs, [len(x) for x in graph.links], axis=0)
        ahead, back = np.zeros((len(ends), 5)), np.zeros((len(ends), 5))
        for _ in range(MESSAGES if len(ends) else 0):
            from_left, from_right = total[ends[:, 0]] - back, total[ends[:, 1]] - ahead
            ahead, back = _spread(from_left[:, :, None] + weight, 1), _spread(from_right[:, None, :] + weight, 2)
            total = base.copy()
            np.add.at(total, ends[:, 1], ahead)
            np.add.at(total, ends[:, 0], back)
        joint = (total[ends[:, 0]] - back)[:, :, None] + (total[ends[:, 1]] - ahead)[:, None, :] + weight
        return _shares(total), _shares(joint.reshape(len(ends), 25)).reshape(-1, 5, 5)

    def learn(self, graph: Graph, labels: np.ndarray) -> None:
        """Raise the labels' likelihood: observed less expected counts, by Adagrad. What
        stands for repeats has the label that any of them has."""
        labels = np.concatenate((labels, np.zeros(len(graph.features) - len(labels), int)))
        np.maximum.at(labels, graph.links[1][:, 1], labels[graph.links[1][:, 0]])
        told = np.eye(5)[labels]
        ends = np.concatenate(graph.links)
        seen = told[ends[:, 0]][:, :, None] * told[ends[:, 1]][:, None, :]
        cut, size = len(graph.links[0]), max(len(labels), 1)
        squares = [np.full_like(self.unary, 1e-8), np.full_like(self.pairs, 1e-8)]
        for _ in range(STEPS):
            nodes, links = self.beliefs(graph)
            gap = seen - links
            slopes = [graph.features.T @ (told - nodes) / size - 1e-4 * self.unary, np.stack((gap[:cut].sum(axis=0), gap[cut:].sum(axis=0))) / size - 1e-4 * self.pairs]
            for weights, slope, square in zip((self.unary, self.pairs), slopes, squares, strict=True):
                square += slope * slope
                weights += 0.3 * slope / np.sqrt(square)

    def added(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """Spans of neighbouring words of one certain label, apart from known spans."""
        graph = Graph(texts)
        out: list[list[Span]] = [[] for _ in texts]
        if not graph.spans or not self.unary.any():
            return out
        belief = self.beliefs(graph)[0][: len(graph.spans)]
        label = np.where(belief.max(axis=1) >= CERTAIN, belief.argmax(axis=1), 0)
        linked = set(graph.links[0][:, 1].tolist())
        runs: list[list[int]] = []
        for node in np.flatnonzero(label).tolist():
            number, start, end = graph.spans[node]
            if runs and node in linked and runs[-1][4] == node - 1 and runs[-1][1] == label[node]:
                runs[-1][3:] = [end, node]
            else:
                runs.append([number, int(label[node]), start, end, node])
        for number, kind, start, end, _ in runs:
            text = texts[number][start:end]
            start += len(text) - len(text.lstrip(_EDGES))
            end -= len(text) - len(text.rstrip(_EDGES))
            if start < end and not any(a < end and start < b for _, a, b in known[number]):
                out[number].append((kind - 1, start, end))
        return out


def _shares(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _spread(score: np.ndarray, axis: int) -> np.ndarray:
    top = score.max(axis=axis, keepdims=True)
    out = np.log(np.exp(score - top).sum(axis=axis)) + top.squeeze(axis)
    return out - out.max(axis=1, keepdims=True)


def _loosely(kind: int, value: str) -> str:
    """The value in a form that no pattern finds. A card number gets a wrong last digit,
    and with it is none."""
    if kind == 2:
        return value[:-1] + str((int(value[-1]) + 1) % 10)
    return value.replace("@", "[at]") if kind == 0 else value.lstrip("+")


def _rewritten(text: str, loose: bool) -> tuple[str, list[Span]]:
    """The text with its patterns' spans, as it stands or with them written loosely."""
    parts, size, at, own = [], 0, 0, []
    for kind, start, end in sorted(pattern_spans(text), key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        value = _loosely(kind, text[start:end]) if loose else text[start:end]
        parts += [text[at:start], value]
        size += start - at + len(value)
        at = end
        if not loose or kind != 2:
            own.append((kind, size - len(value), size))
    return "".join([*parts, text[at:]]), own


def fit(texts: list[str]) -> Field:
    """Learn from the patterns' spans in texts: as they stand, and followed by the same
    text with its data written loosely, which repeats most of its words."""
    field, shown, marks = Field(), [], []
    for text in texts:
        (plain, own), (loose, more) = _rewritten(text, False), _rewritten(text, True)
        shown += [plain, f"{plain}\n{loose}"]
        marks += [own, own + [(kind, start + len(plain) + 1, end + len(plain) + 1) for kind, start, end in more]]
    graph = Graph(shown)
    label = [next((k + 1 for k, a, b in marks[n] if a < end and start < b), 0) for n, start, end in graph.spans]
    if any(label):
        field.learn(graph, np.array(label))
    return field


def find_spans(text: Column, field) -> Column:
    """The patterns' spans and the added ones, each as kind, start and end."""
    spans = "array<struct<rank: int, start: int, end: int>>"

    @F.arrow_udf(f"struct<base: {spans}, added: {spans}>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(x, pa.int32()) for x in ("rank", "start", "end")]))
        shape = pa.struct([("base", kind), ("added", kind)])
        named = lambda rows: pa.array([[dict(zip(("rank", "start", "end"), s, strict=True)) for s in row] for row in rows], kind)
        for batch in batches:
            parts = [pa.array([], shape)]
            for part in slices(batch):
                texts = part.to_pylist()
                base = [pattern_spans(t) for t in texts]
                parts.append(pa.StructArray.from_arrays([named(base), named(field.value.added(texts, base))], ["base", "added"]))
            yield pa.concat_arrays(parts)

    return found(text)


def has_pattern(text: Column) -> Column:
    """Whether the patterns find anything in each text."""

    @F.arrow_udf("boolean")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bool(pattern_spans(t)) for part in slices(batch) for t in part.to_pylist()], pa.bool_())

    return searched(text)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``base`` and ``added`` spans."""
    lowest = lambda rows: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    picked = lowest(docs.where(has_pattern(F.col("text")))).union(lowest(docs)).distinct()
    sample = docs.join(F.broadcast(picked), "doc_id").select("doc_id", "text").toArrow()
    texts = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].to_pylist()
    field = docs.sparkSession.sparkContext.broadcast(fit([t or "" for t in texts]))
    return docs.select("doc_id", find_spans(F.col("text"), field).alias("found")).select("doc_id", "found.*")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the patterns' spans, their digest, and all spans, by kind and start."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["rank"] == k)).cast("long")
    return personal_data(docs).select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
