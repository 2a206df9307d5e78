"""Toxic spans, tagged by a linear-chain conditional random field, and a toxicity score per document.

The field tags each word of a text as toxic or clean, from the word itself, its beginnings and
its neighbours, and from the tag before it. It learns from words whose tags follow from labelled
documents: all words of a clean document are clean; a word of a toxic document is toxic if it, or
one of its beginnings, occurs in a surely larger share of the toxic documents. The forward-backward
pass gives each word's probability of being toxic. The sum of their fourth powers, in which doubtful words
count little, gives the document's score, together with the number of words; stretches of words with at least even odds are its toxic spans.

The two passes are chains of 2x2 matrices. They are multiplied in blocks side by side, so texts of
any length are tagged exactly and whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.llm.frames import stored, with_text_columns
from hortiflow.llm.tokens import NOT_ALPHANUMERIC, byte_values, hash_spans, mix, ngrams, slices, text_buffers, word_batches, word_spans

BUCKETS = 1 << 20
BEGINNINGS = (3, 4, 5, 6, 7, 8)
WINDOW = 32
_OWN = 1 + len(BEGINNINGS)
_STEP = 64
SURE = 3.0
SIGNIFICANT = 24.0


def word_features(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Buckets of each word, its beginnings (0 where it has no more letters), and the words before and after it in its text."""
    sizes = np.array([0, *BEGINNINGS])[:, None]
    ends = np.where(sizes, np.minimum(starts + sizes, stops), stops)
    own = hash_spans(byte_values(data), np.broadcast_to(starts, ends.shape), ends)
    own[1:] = np.where(stops - starts > sizes[1:], mix(own[1:] + sizes[1:].astype(np.uint64)), 0)
    words = own[0]
    before, after = np.zeros_like(words), np.zeros_like(words)
    before[1:], after[:-1] = mix(words[:-1] + np.uint64(11)), mix(words[1:] + np.uint64(12))
    inner = first[:-1][np.diff(first) > 0]
    before[inner] = 0
    after[inner[1:] - 1] = 0
    return (np.stack([*own, before, after], 1) >> np.uint64(44)).astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, index of each row's first word, features, byte where each word starts, and ends) per slice of a column."""
    data, offsets = text_buffers(texts)
    for row, last in slices(offsets):
        starts, stops, first = word_spans(data, offsets[row:last + 1], NOT_ALPHANUMERIC)
        own = data[offsets[row]:offsets[last]]
        yield row, first, word_features(own, starts, stops, first) if len(starts) else np.zeros((0, _OWN + 2), np.int32), starts, stops


def messages(odds: np.ndarray, begins: np.ndarray, links: np.ndarray, start: float) -> np.ndarray:
    """For each word, the odds of "toxic" that the words before it pass on; first words, which ``begins`` marks, get ``start``.

    ``odds`` are the words' own; ``links[i, j]`` is the weight of tag j after tag i (0 clean, 1 toxic).
    """
    n = len(odds)
    rows = -(-n // _STEP)

    def blocks(inner: np.ndarray | float, first: float, rest: float) -> np.ndarray:
        out = np.full(rows * _STEP, rest)
        out[1:n] = inner
        out[:n][begins] = first
        return np.ascontiguousarray(out.reshape(rows, _STEP).T)

    # Each word's matrix ((a, b), (c, d)) turns odds r into (a r + b) / (c r + d).
    a, b = blocks(links[1, 1] * odds[:-1], start, 1.0), blocks(links[0, 1], start, 0.0)
    c, d = blocks(links[1, 0] * odds[:-1], 1.0, 0.0), blocks(links[0, 0], 1.0, 1.0)
    for k in range(1, _STEP):
        size = c[k - 1] + d[k - 1]
        a0, b0, c0, d0 = a[k - 1] / size, b[k - 1] / size, c[k - 1] / size, d[k - 1] / size
        a[k], b[k] = a[k] * a0 + b[k] * c0, a[k] * b0 + b[k] * d0
        c[k], d[k] = c[k] * a0 + d[k] * c0, c[k] * b0 + d[k] * d0
    arriving, carried = np.empty(rows), 1.0
    for k, (a1, b1, c1, d1) in enumerate(zip(a[-1].tolist(), b[-1].tolist(), c[-1].tolist(), d[-1].tolist())):
        arriving[k] = carried
        carried = (a1 * carried + b1) / (c1 * carried + d1)
    return ((a * arriving + b) / (c * arriving + d)).T.reshape(-1)[:n]


def forward_backward(odds: np.ndarray, begins: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds that each word gets from the words before it, and from those after it; a text starts as if after a clean word."""
    ends = np.append(begins[1:], True)
    return messages(odds, begins, links, links[0, 1] / links[0, 0]), messages(odds[::-1], ends[::-1], links.T, 1.0)[::-1]


@dataclass
class Tagger:
    """Weights of the features, of a tag after another, and of what a document's score is made of."""

    weights: np.ndarray
    links: np.ndarray
    document: np.ndarray

    def probabilities(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic."""
        if not len(features):
            return np.zeros(0)
        odds = self.own_odds(features)
        before, after = forward_backward(odds, begins, self.links)
        odds = odds * before * after
        return odds / (1 + odds)

    def own_odds(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[features].sum(1, dtype=float), -30, 30))

    def scores(self, toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Documents' probabilities of being toxic, from the evidence in their words and the number of words."""
        return _sigmoid(_summary(toxic, words) @ self.document)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summary(toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), np.log(toxic + 0.01), np.log1p(words)], 1)


def first_words(first: np.ndarray) -> np.ndarray:
    """Marks the first word of each text."""
    begins = np.zeros(first[-1], bool)
    begins[first[:-1][np.diff(first) > 0]] = True
    return begins


def fit_field(features: np.ndarray, begins: np.ndarray, tags: np.ndarray, steps: int = 600, batch: int = 1 << 13) -> tuple[np.ndarray, np.ndarray]:
    """Weights and links that make the given tags likely, by gradient steps over batches of whole sequences."""
    weights = np.zeros(BUCKETS, np.float32)
    links = np.array([[0.0, -4.0], [0.0, -2.0]])
    taken = np.zeros(BUCKETS, bool)
    for a in range(0, len(features), batch):
        taken[features[a:a + batch]] = True
    used, own = np.flatnonzero(taken), np.cumsum(taken, dtype=np.int32) - 1
    tagger = Tagger(np.zeros(len(used)), np.exp(links), np.zeros(3))
    squares, link_squares = np.full(len(used), 1e-4), np.full((2, 2), 1e-4)
    heads = np.flatnonzero(begins)
    cuts = np.unique([*heads[np.searchsorted(heads, np.arange(0, len(tags), batch), "right") - 1], len(tags)]) if len(tags) else [0]
    for k in range(steps if len(tags) else 0):
        a, b = cuts[k % (len(cuts) - 1):][:2]
        part, starts, truth = own[features[a:b]], begins[a:b], tags[a:b]
        odds = tagger.own_odds(part)
        before, after = forward_backward(odds, starts, tagger.links)
        joint = odds * before * after
        error = joint / (1 + joint) - truth
        slope = np.bincount(part.ravel(), np.repeat(error, part.shape[1]), len(used)) + 1e-3 * tagger.weights
        slope[used == 0] = 0
        squares += slope * slope
        tagger.weights -= 0.3 * slope / np.sqrt(squares)
        # How often each tag follows another: expected under the model, less what the tags show.
        inner = ~starts[1:]
        left = np.stack([np.ones(b - a - 1), (odds * before)[:-1]], 1)[inner]
        right = np.stack([np.ones(b - a - 1), (odds * after)[1:]], 1)[inner]
        pairs = left[:, :, None] * right[:, None, :] * tagger.links
        expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        seen = np.bincount(truth[:-1][inner] * np.uint8(2) + truth[1:][inner], minlength=4).reshape(2, 2)
        slope = expected - seen + 1e-3 * links
        link_squares += slope * slope
        links -= 0.1 * slope / np.sqrt(link_squares)
        links[0, 0] = 0
        tagger.links = np.exp(links)
    weights[used] = tagger.weights
    return weights, tagger.links


def fit_documents(toxic: np.ndarray, words: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of labels on the summary of each document, by Newton's method."""
    x, found = _summary(toxic, words), np.zeros(3)
    for _ in range(30):
        p = _sigmoid(x @ found)
        slope = x.T @ (weights * (p - labels)) + 0.1 * found
        found -= np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return found


def _evidence(texts: DataFrame) -> np.ndarray:
    """For buckets that occur significantly more often in toxic documents (likelihood ratio test), by what log odds ratio; minus infinity for others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for row, first, features, _, _ in text_features(batch.column("text")):
                for k, (a, b) in enumerate(zip(first, first[1:])):
                    held[labels[row + k], np.unique(features[a:b, :_OWN])] += 1
        at = np.flatnonzero(held.any(0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[0, at]), pa.array(held[1, at])], ["bucket", "clean", "toxic"])

    counts = (texts.mapInArrow(count, "bucket int, clean int, toxic int").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3").toArrow())
    bucket, clean, toxic = (counts[name].to_numpy() for name in ("bucket", "clean", "toxic"))
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = np.full(BUCKETS, -np.inf, np.float32)
    counts = np.stack([toxic, clean, sizes.get(1, 0) - toxic, sizes.get(0, 0) - clean]) + 0.5
    total = counts.sum(0)
    expected = np.stack([(counts[0] + counts[1]) * (counts[0] + counts[2]), (counts[0] + counts[1]) * (counts[1] + counts[3]),
                         (counts[2] + counts[3]) * (counts[0] + counts[2]), (counts[2] + counts[3]) * (counts[1] + counts[3])]) / total
    test = 2 * (counts * np.log(counts / expected)).sum(0)
    ratio = np.log(counts[0] * counts[3] / (counts[1] * counts[2]))
    out[bucket] = np.where(test >= SIGNIFICANT, ratio, -np.inf)
    out[0] = -np.inf
    return out


def _tagged_windows(texts: DataFrame, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, first words and tags of stretches of ``WINDOW`` words: all with clear evidence in them, and each sixteenth other one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for row, first, features, _, _ in text_features(batch.column("text")):
                if not len(features):
                    continue
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                begins = (np.arange(len(text)) - first[text]) % WINDOW == 0
                window = np.cumsum(begins) - 1
                sure = evidence[features[:, :_OWN]].max(1)
                chosen = np.bincount(window, sure >= SURE) > 0
                chosen |= mix(features[begins, 0].astype(np.uint64)) % np.uint64(16) == 0
                keep = chosen[window]
                tags = (sure >= SURE) & (labels[row + text] == 1)
                yield pa.RecordBatch.from_arrays([pa.array([features[keep].tobytes()]), pa.array([begins[keep].tobytes()]),
                                                  pa.array([tags[keep].tobytes()])], ["features", "begins", "tags"])

    found = texts.mapInArrow(cut, "features binary, begins binary, tags binary").toArrow()
    features, begins, tags = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in found[name])])
                              for name, kind in (("features", np.int32), ("begins", bool), ("tags", np.uint8)))
    return features.reshape(-1, _OWN + 2), begins, tags


def _least_shingle(texts: pa.Array) -> list[np.ndarray]:
    """The least hash of three consecutive words of each text, which copies with few changes mostly share."""
    least = np.full(len(texts), np.iinfo(np.int64).max)
    for row, last, words, first in word_batches(texts, NOT_ALPHANUMERIC):
        shingles = ngrams(words, 3).view(np.int64)
        for k, (a, b) in enumerate(zip(first, first[1:])):
            if b - a >= 3:
                least[row + k] = shingles[a:b - 2].min()
            elif b > a:
                least[row + k] = words[a:b].view(np.int64).min()
    return [least]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 4000, text: str = "text", key: str = "doc_id") -> Tagger:
    """Learn from at most ``most`` toxic and as many clean documents, chosen by the hash of their key.

    ``labels`` has ``key`` and a 0/1 column ``label``; rows with nulls in either are left out, and keys that ``docs``
    lacks teach nothing. With no toxic or no clean document, all texts get about the same score.
    """
    known = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").dropna()
             .dropDuplicates(["key"]))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(most) for value in (0, 1)]
    texts = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "key"))  # at most twice ``most`` rows
    # Of near copies one is enough: their words are no independent evidence.
    texts = with_text_columns(texts, "sketch bigint", lambda: _least_shingle).dropDuplicates(["label", "sketch"])
    texts = stored(texts.select("label", "text"), "labelled")
    features, begins, tags = _tagged_windows(texts, _evidence(texts))
    weights, links = fit_field(features, begins, tags)
    sums = with_text_columns(texts, "toxic double, words bigint", lambda: Tagging(Tagger(weights, links, np.zeros(3))).sums)
    rows = sums.select("label", "toxic", "words").toArrow()
    truth = rows["label"].to_numpy()
    # A class of which only a part was chosen counts in full.
    share = np.array([sizes.get(value, 0) / max(np.sum(truth == value), 1) for value in (0, 1)])
    return Tagger(weights, links, fit_documents(rows["toxic"].to_numpy(), rows["words"].to_numpy(), truth, share[truth]))


class Tagging:
    """Applies a tagger to columns of texts."""

    def __init__(self, tagger: Tagger) -> None:
        self.tagger = tagger

    def words(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for row, first, features, starts, stops in text_features(texts):
            yield row, first, self.tagger.probabilities(features, first_words(first)), starts, stops

    def sums(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's sum of fourth powers of probabilities and its number of words."""
        toxic, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for row, first, p, _, _ in self.words(texts):
            toxic[row:row + len(first) - 1] = np.diff(np.concatenate([[0], np.cumsum(p ** 4)])[first])
            words[row:row + len(first) - 1] = np.diff(first)
        return [toxic, words]

    def spans(self, texts: pa.Array) -> list:
        """Each text's score and its toxic spans in characters."""
        data, offsets = text_buffers(texts)
        toxic, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, first, p, starts, stops in self.words(texts):
            last = row + len(first) - 1
            toxic[row:last] = np.diff(np.concatenate([[0], np.cumsum(p ** 4)])[first])
            words[row:last] = np.diff(first)
            hit = np.flatnonzero(p >= 0.5)
            if not len(hit):
                continue
            letters = np.concatenate([[0], np.cumsum(data[offsets[row]:offsets[last]] & 0xC0 != 0x80)])
            text = np.searchsorted(first, hit, "right") - 1
            new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(text) > 0)])
            ends = np.append(np.flatnonzero(new)[1:], len(hit)) - 1
            for a, b in zip(np.flatnonzero(new), ends):
                base = letters[offsets[row + text[a]] - offsets[row]]
                spans[row + text[a]].append({"start": int(letters[starts[hit[a]]] - base), "stop": int(letters[stops[hit[b]]] - base),
                                             "score": float(p[hit[a]:hit[b] + 1].max())})
        return [self.tagger.scores(toxic, words), spans]


def tag(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic (null: as empty), and ``spans``; they replace such columns.

    ``spans`` are the toxic stretches in order: the first character, the one after the last, and the likeliest word's probability.
    """
    return with_text_columns(docs, "score double, spans array<struct<start bigint, stop bigint, score double>>",
                             lambda: Tagging(tagger).spans, text)
