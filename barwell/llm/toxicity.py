"""Toxicity scores from subword-bag embeddings and a linear softmax.

A window of words is the average of the embeddings of its character n-grams, so a
misspelling shares most of its vector with the word it stands for. A linear
softmax reads the window; embeddings and softmax are trained together by gradient
steps in numpy. A few insults make a long document toxic, so a document counts as
its most toxic windows: training learns from these windows of toxic documents and
from any window of clean ones, and scoring takes the highest window of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.llm import texts

BUCKETS, SIZE = 1 << 17, 8
GRAMS = (3, 4, 5, 6)
WINDOW = 4
TOP_WINDOWS = 3  # a document's mark is the mean of so many highest windows
THRESHOLD = 0.7
MAX_EXAMPLES = 2_000  # labelled documents of each class that a model is trained on, at most
MAX_EXAMPLE_CHARACTERS = 20_000  # longer documents are not used as examples; they are scored whole
ROUNDS, BATCH, RATE = 5, 512, 0.1
WORDS_AT_A_TIME = 100_000
EDGES = ".,;:!?\"'()[]{}"


def subwords(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the words' character n-grams, each word framed by < and >, and the word of each."""
    found = [word.strip(EDGES) or word for word in found]
    letters = np.frombuffer(f"<{'><'.join(found)}>".encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 2
    word = np.repeat(np.arange(len(found)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))  # letters from here to the word's end
    run, buckets, words = letters, [], []
    for n in range(2, max(GRAMS) + 1):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(left[:len(run)] >= n)
            buckets.append((texts.mixed(run[inside]) >> np.uint64(40)).astype(np.int64) % BUCKETS)
            words.append(word[inside])
    return np.concatenate(buckets), np.concatenate(words)


@dataclass(frozen=True)
class Model:
    """``weights``: what each bucket adds to the log-odds; the other two turn a document's mark into its log-odds."""

    weights: np.ndarray
    slope: float
    shift: float


class Scorer:
    def __init__(self, model: Model):
        self.model = model

    def word_sums(self, found: list[str]) -> np.ndarray:
        """For each word, the sum of its buckets' weights and how many they are."""
        buckets, word = subwords(found)
        return np.column_stack([np.bincount(word, self.model.weights[buckets]), np.bincount(word)])

    def mark(self, text: str) -> float:
        """The mean log-odds of the text's highest windows; 0 for a text without words."""
        found = text.lower().split()
        if not found:
            return 0.0
        parts = [self.word_sums(found[i:i + WORDS_AT_A_TIME]) for i in range(0, len(found), WORDS_AT_A_TIME)]
        sums = np.vstack([np.zeros((1, 2)), np.concatenate(parts).cumsum(0)])
        n = min(WINDOW, len(found))
        window = sums[n:] - sums[:-n]
        marks = window[:, 0] / window[:, 1]
        # Of n windows in a row only the highest counts, so that one word is not taken n times.
        marks = np.concatenate([marks, np.full(-len(marks) % n, marks.min())]).reshape(-1, n).max(1)
        top = np.sort(marks)[-TOP_WINDOWS:]
        return float((top.sum() + (TOP_WINDOWS - len(top)) * marks.min()) / TOP_WINDOWS)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.model.slope * self.mark(text) + self.model.shift, -30, 30))))


def windows(text: str) -> list[np.ndarray]:
    """The buckets of each half-overlapping window of a text, as views of one small array."""
    found = text.lower().split()
    buckets, word = subwords(found)
    order = np.argsort(word, kind="stable")
    edges = np.searchsorted(word[order], np.arange(len(found) + 1))
    buckets = buckets[order].astype(np.int32)
    starts = range(0, max(1, len(found) - WINDOW // 2), WINDOW // 2)
    return [buckets[edges[i]:edges[min(i + WINDOW, len(found))]] for i in starts]


def train(examples: list[tuple[str, int]], seed: int = 7) -> Model:
    """A model of (text, label) examples; with fewer than five of either label, one that scores every text alike.

    A fifth of the examples is kept from the embeddings and fits the two numbers
    that turn a document's mark into its probability.
    """
    draw = np.random.default_rng(seed)
    examples = [(text, label) for text, label in examples if text.strip()]
    toxic = [text for text, label in examples if label == 1]
    clean = [text for text, label in examples if label != 1]
    if len(toxic) < 5 or len(clean) < 5:
        return Model(np.zeros(BUCKETS), 0.0, float(np.log((len(toxic) + 1) / (len(clean) + 1))))
    fitted = [[windows(x) for x in kind[len(kind) // 5:]] for kind in (clean, toxic)]
    vectors = draw.normal(0, 0.1, (BUCKETS, SIZE))
    softmax = draw.normal(0, 0.1, (SIZE, 2))
    bias = np.zeros(2)
    steepness = np.full(BUCKETS, 1e-8)
    negatives = [w for text in fitted[0] for w in text]
    for turn in range(ROUNDS):
        weights = vectors @ (softmax[:, 1] - softmax[:, 0])
        positives = []
        for text in fitted[1]:
            marks = np.array([weights[w].mean() for w in text])
            # At first any window may be the toxic one; later the model points to it.
            positives += text if turn == 0 else [text[i] for i in np.argsort(-marks)[:TOP_WINDOWS]]
        clean_windows = [negatives[i] for i in draw.permutation(len(negatives))[:max(4 * len(positives), 20_000)]]
        data = [*((w, 0) for w in clean_windows), *((w, 1) for w in positives)]
        share = len(clean_windows) / max(1, len(positives))
        order = draw.permutation(len(data))
        for at in range(0, len(order), BATCH):
            batch = [data[i] for i in order[at:at + BATCH]]
            step(batch, vectors, softmax, bias, steepness, min(share, 10.0), RATE * (1 - turn / ROUNDS))
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    scorer = Scorer(Model(weights, 1.0, 0.0))
    kept = [(scorer.mark(x), y) for y, kind in enumerate((clean, toxic)) for x in kind[:len(kind) // 5]]
    return Model(weights, *calibrated(np.array([x for x, _ in kept]), np.array([y for _, y in kept])))


def step(batch, vectors, softmax, bias, steepness, positive_weight, rate) -> None:
    """One gradient step on the embeddings and the softmax together."""
    sizes = np.array([len(w) for w, _ in batch])
    flat = np.concatenate([w for w, _ in batch])
    labels = np.array([y for _, y in batch])
    bags = np.add.reduceat(vectors[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
    logits = bags @ softmax + bias
    odds = np.exp(logits - logits.max(1, keepdims=True))
    error = odds / odds.sum(1, keepdims=True)
    error[np.arange(len(batch)), labels] -= 1
    error *= np.where(labels == 1, positive_weight, 1.0)[:, None] / np.where(labels == 1, positive_weight, 1.0).sum()
    back = error @ softmax.T
    softmax -= rate * bags.T @ error
    bias -= rate * error.sum(0)
    # Buckets move by their own scale of past gradients, so rare n-grams learn as fast as common ones.
    change = np.repeat(back / sizes[:, None], sizes, axis=0)
    touched, place = np.unique(flat, return_inverse=True)
    change = np.column_stack([np.bincount(place, change[:, k]) for k in range(SIZE)])
    steepness[touched] += (change ** 2).mean(1)
    vectors[touched] -= rate * change / np.sqrt(steepness[touched])[:, None]


def calibrated(marks: np.ndarray, labels: np.ndarray, turns: int = 50) -> tuple[float, float]:
    """(slope, shift) of the logistic curve through marks and labels, by Newton's method, slightly drawn to 0."""
    centre, spread = marks.mean(), marks.std() or 1.0
    x = np.column_stack([(marks - centre) / spread, np.ones(len(marks))])
    beta = np.zeros(2)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = np.array([0.1, 0.0])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-6)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - pull * beta), -2, 2)
    return float(max(beta[0], 0.0) / spread), float(beta[1] - max(beta[0], 0.0) * centre / spread)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> list[tuple[str, int]]:
    """At most ``limit`` training texts of each class, chosen by a hash of the id."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") == 1).cast("int").alias("toxic"))
    usable = texts.id_and_text(docs).where(F.length("text").between(1, MAX_EXAMPLE_CHARACTERS))
    # Somewhat more ids than needed, as some documents are absent, empty or too long.
    ids = [chosen.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * limit) for y in (0, 1)]
    rows = usable.join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id").select("doc_id", "text", "toxic")
    found = [rows.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(limit) for y in (0, 1)]
    return [(row.text, row.toxic) for row in found[0].unionByName(found[1]).select("text", "toxic").collect()]


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; a null or empty text scores as one without signs.

    Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB at any size of the corpus

    def start():
        scorer = Scorer(shared.value)

        def row(doc_id, text):
            found = scorer.score(text)
            return doc_id, found, int(found >= threshold)

        return row

    return texts.map_rows(texts.id_and_text(docs), "doc_id long, score double, predicted int", start)


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scorer = Scorer(shared.value)
        return lambda found: ([scorer.score(text) < threshold for text in found], None)

    return texts.map_batches(docs, start)
