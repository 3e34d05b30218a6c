"""Toxicity scores from a small recurrent network over words and characters.

Each word is described by how much more often it, and its character 4-grams,
occur in toxic training texts than in others. A gated recurrent network reads
windows of words in both directions, attention pools its states, and a logistic
unit scores the window. A document scores as its most toxic window; windows
overlap and cover the whole text. The network is trained in numpy on a bounded
sample of labelled documents: half of it gives the word and character weights,
the other half trains the network on each document's highest-scoring window.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.llm.common import per_chunk, read_table, utf8, words_of

MAX_TRAINING_DOCUMENTS = 1500  # of each class
MAX_TRAINING_CHARS = 20_000  # longer documents aren't trained on
WINDOW_WORDS = 32
STRIDE_WORDS = 16
HIDDEN = 8
STEPS_PER_ROUND = 120
THRESHOLD = 0.5
_BUCKET_BITS = 18
_INPUTS = 4
_WINDOWS_AT_ONCE = 8192


def _char_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' byte 4-grams, borders included, and where each word's begin."""
    data = np.frombuffer(b"".join(b" " + w + b"  " for w in words), np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inside = np.arange(lengths.sum()) + 3 * np.repeat(np.arange(len(words)), lengths)
    return (grams[inside] * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS), starts


def _word_buckets(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) & ((1 << _BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """Tables of word and character weights, and the network's arrays by name."""

    words: np.ndarray
    chars: np.ndarray
    net: dict[str, np.ndarray]

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """A row of inputs for each word, after a row of zeros for padding."""
        rows = np.zeros((len(words) + 1, _INPUTS), np.float32)
        if words:
            buckets, starts = _char_buckets(words)
            weights = self.chars[buckets]
            rows[1:, 0] = self.words[_word_buckets(words)]
            rows[1:, 1] = np.maximum.reduceat(weights, starts)
            rows[1:, 2] = np.minimum.reduceat(weights, starts)
            rows[1:, 3] = np.add.reduceat(weights, starts) / np.diff(np.append(starts, len(weights)))
        return rows

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs by word, word numbers by window, and each text's first window."""
        known: dict[bytes, int] = defaultdict(count(1).__next__)
        ids: list[int] = []
        starts, ends, first = [], [], []
        for text in texts:
            at = len(ids)
            ids += map(known.__getitem__, words_of(text))
            last = max(at, len(ids) - WINDOW_WORDS)
            first.append(len(starts))
            starts += [*range(at, last, STRIDE_WORDS), last]
            ends += [len(ids)] * (len(starts) - len(ends))
        places = np.array(starts)[:, None] + np.arange(WINDOW_WORDS)
        padded = np.array(ids + [0] * WINDOW_WORDS, np.int32)
        return self.inputs(list(known)), np.where(places < np.array(ends)[:, None], padded[places], 0), np.array(first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text's most toxic window."""
        if not texts:
            return np.zeros(0)
        inputs, windows, first = self.windows(texts)
        parts = range(0, len(windows), _WINDOWS_AT_ONCE)
        logits = np.concatenate([forward(self.net, inputs, windows[i : i + _WINDOWS_AT_ONCE])[0] for i in parts])
        return _sigmoid(np.maximum.reduceat(logits, first).astype(float))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    h = HIDDEN
    shapes = {"query": (2 * h,), "out": (2 * h,), "bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_x": (_INPUTS, 3 * h), f"{way}_h": (h, 3 * h), f"{way}_b": (3 * h,)}
    return {k: (rng.normal(0, 0.3, s) * (k[-1] != "b" and k != "bias")).astype(np.float32) for k, s in shapes.items()}


def _read(net: dict, way: str, inputs: np.ndarray, windows: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction at every place, and what the gradient needs."""
    h, steps = HIDDEN, []
    state = np.zeros((len(windows), h), np.float32)
    states = np.empty((windows.shape[1], len(windows), h), np.float32)
    from_input = inputs @ net[f"{way}_x"] + net[f"{way}_b"]
    for t in range(windows.shape[1]) if way == "ahead" else reversed(range(windows.shape[1])):
        x, before = from_input[windows[:, t]], state
        rest = before @ net[f"{way}_h"]
        gates = _sigmoid(x[:, : 2 * h] + rest[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h :] + reset * rest[:, 2 * h :])
        state = states[t] = new + update * (before - new)
        if keep:
            steps.append((t, before, update, reset, new, rest[:, 2 * h :]))
    return states, steps


def forward(net: dict, inputs: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """A logit for each window."""
    ahead, back = (_read(net, way, inputs, windows, keep) for way in ("ahead", "back"))
    states = np.concatenate([ahead[0], back[0]], axis=2)
    weight = states @ net["query"]
    weight = np.exp(weight - weight.max(axis=0)) * (windows.T > 0)
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ net["out"] + net["bias"], (states, weight, pooled, ahead[1], back[1])


def gradient(net: dict, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss over the windows."""
    logits, (states, weight, pooled, *steps) = forward(net, inputs, windows, keep=True)
    error = (_sigmoid(logits) - labels) / len(labels)
    to_pooled = np.outer(error, net["out"])
    to_weight = np.einsum("tnh,nh->tn", states, to_pooled)
    to_query = weight * (to_weight - (weight * to_weight).sum(axis=0))
    to_states = weight[:, :, None] * to_pooled + to_query[:, :, None] * net["query"]
    out = {"out": error @ pooled, "bias": error.sum(keepdims=True), "query": np.einsum("tn,tnh->h", to_query, states)}
    h = HIDDEN
    for way, taken, part in (("ahead", steps[0], slice(0, h)), ("back", steps[1], slice(h, 2 * h))):
        grads = {k: np.zeros_like(net[f"{way}_{k}"]) for k in "xhb"}
        carried = np.zeros((len(windows), h), np.float32)
        for t, before, update, reset, new, rest in reversed(taken):
            to_state = carried + to_states[t][:, part]
            to_new = to_state * (1 - update) * (1 - new**2)
            to_update = to_state * (before - new) * update * (1 - update)
            to_reset = to_new * rest * reset * (1 - reset)
            to_input = np.concatenate([to_update, to_reset, to_new], axis=1)
            to_rest = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            grads["x"] += inputs[windows[:, t]].T @ to_input
            grads["b"] += to_input.sum(axis=0)
            grads["h"] += before.T @ to_rest
            carried = to_state * update + to_rest @ net[f"{way}_h"].T
        out |= {f"{way}_{k}": v for k, v in grads.items()}
    return out


def _used(inputs: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of the words in ``windows`` alone, and the windows renumbered; row 0 stays the padding."""
    words, places = np.unique(np.append(0, windows), return_inverse=True)
    return inputs[words], places[1:].reshape(windows.shape)


def _weights(buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier a toxic text holds each bucket: log odds, less for rare ones."""
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    for found, label in zip(buckets, labels):
        counts[label, np.unique(found)] += 1
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    seen = counts.sum(axis=0)
    return (np.log(share[1] / share[0]) * seen / (seen + 3) / 2).astype(np.float32)


def train(texts: list[bytes], labels: list[int], rounds: int = 6, seed: int = 7) -> ToxicityModel:
    """A model from labelled texts. With one class only, every text gets that
    class's share among the labels as its score."""
    labels = np.array(labels, np.int64)
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    nothing = np.zeros(1 << _BUCKET_BITS, np.float32)
    if len(set(labels.tolist())) < 2:
        net["out"][:] = 0
        net["bias"][:] = 30 * (2 * labels.max() - 1) if len(labels) else 0
        return ToxicityModel(nothing, nothing, net)
    order = rng.permutation(len(labels))
    order = order[np.argsort(labels[order], kind="stable")]  # halves with the same share of each class
    tables, rest = order[::2], order[1::2]
    words = [list(set(words_of(texts[i]))) or [b"-"] for i in tables]
    model = ToxicityModel(
        _weights([_word_buckets(w) for w in words], labels[tables]),
        _weights([_char_buckets(w)[0] for w in words], labels[tables]),
        net,
    )
    rest = rest if len(set(labels[rest].tolist())) == 2 else order
    inputs, windows, first = model.windows([texts[i] for i in rest])
    strength = inputs[:, :2].max(axis=1)[windows].max(axis=1)  # to begin with, the strongest word decides
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    step = 0
    for _ in range(rounds):
        ends = np.append(first[1:], len(windows))
        top = np.array([a + np.argmax(strength[a:b]) for a, b in zip(first, ends)])
        for _ in range(STEPS_PER_ROUND):
            step += 1
            part = rng.integers(0, len(top), 64)
            for k, g in gradient(net, *_used(inputs, windows[top[part]]), labels[rest][part]).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g**2 - square)
                net[k] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        strength = np.concatenate(
            [forward(net, inputs, windows[i : i + _WINDOWS_AT_ONCE])[0] for i in range(0, len(windows), _WINDOWS_AT_ONCE)]
        )
    return model


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from at most ``MAX_TRAINING_DOCUMENTS`` rows of each class (0 and
    1), picked by a hash of their text. Rows with a null or empty text, a null
    label or more than ``MAX_TRAINING_CHARS`` characters aren't used."""
    usable = labelled.where(F.length(text_col).between(1, MAX_TRAINING_CHARS))
    texts, labels = [], []
    for label in (0, 1):
        picked = usable.where(F.col(label_col) == label).select(utf8(text_col).alias("text"))
        rows = picked.orderBy(F.xxhash64("text"), "text").limit(MAX_TRAINING_DOCUMENTS).collect()
        texts += [bytes(r["text"]) for r in rows]
        labels += [label] * len(rows)
    return train(texts, labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole text. A text without
    words, null included, has the score of an empty window. An earlier
    ``score`` column is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of constant size
    kept = [c for c in docs.columns if c != "score"]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema

    def work(rows: pa.RecordBatch) -> dict:
        scores = shared.value.score(rows.column("_utf8").to_pylist())
        return {c: rows.column(c) for c in kept} | {"score": pa.array(scores, pa.float64())}

    return per_chunk(docs.select(*kept, utf8(text_col).alias("_utf8")), "_utf8", work, schema)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model from the labelled ``documents`` that aren't held out.

    Documents are picked by a hash of their ids, as many of each class as can be
    used and some to spare for texts that can't, before any text is read.
    """
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for row in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect():
        wanted |= (F.col("toxic") == row["toxic"]) & (share * row["count"] < 1.5 * MAX_TRAINING_DOCUMENTS)
    picked = F.broadcast(labels.where(wanted))  # of constant size
    return fit_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(picked, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_on_labels(spark, tables_dir))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
