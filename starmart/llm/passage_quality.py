"""Document quality learned from document labels, by attention over passages.

A label says whether a document is good, not which part of it makes it so. Every passage is
therefore encoded on its own, and the model learns by itself how much each one counts: gated
attention weighs the passages, and the weighted sum of their representations is scored.

A passage's encoding knows nothing of the language: which kinds of characters follow each other,
which words (hashed) it holds, and how many of them repeat.

The model is fitted in one task on a bounded sample of labelled documents; all documents are then
scored where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import staged, text_bytes

PASSAGE_WORDS = 64
# Labelled documents that the model is fitted on, about.
MAX_LABELLED = 8000
# Text encoded together; a longer text is encoded in parts, each starting a passage.
BYTES_PER_STEP = 1 << 19
HIDDEN = 24
EPOCHS = 30
DOCUMENTS_PER_STEP = 64
LEARNING_RATE = 0.01
DECAY = 1e-4

# Kinds of bytes: white space, line breaks, digits, small and capital letters, non-ASCII ones, and
# groups of punctuation that text, numbers and markup use.
_KINDS = [b" \t\x0b\x0c\r", b"\n", b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
          bytes(range(128, 256)), b".", b",;:", b"!?", b"'\"`", b"()[]{}", b"-_/\\", b"#*$%&", b"|<>=+~^@"]
N_KINDS = 16
WORD_SLOTS = 256
FEATURES = N_KINDS ** 2 + WORD_SLOTS + 2

_KIND = np.full(256, N_KINDS - 1, np.int64)
for _number, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _number


_WEIGHTS = np.random.default_rng(1).integers(1, 1 << 63, (32, 256)).astype(np.uint64)
_WEIGHTS[:, 65:91] = _WEIGHTS[:, 97:123]  # A-Z count as a-z


def _counts(rows: np.ndarray, slots: np.ndarray, n_rows: int, n_slots: int) -> np.ndarray:
    """Square roots of the shares of each slot in each row."""
    counts = np.bincount(rows * n_slots + slots, minlength=n_rows * n_slots).reshape(n_rows, n_slots)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the number of the text it belongs to. Every text
    has at least one passage."""
    # A line break before and after each text keeps their words apart and gives an empty text a byte.
    body = np.frombuffer(b"\n" + b"\n".join(texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    kind = _KIND[body]
    in_word = kind > 1
    begins = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    before = np.searchsorted(begins, starts)
    n_words = np.diff(before, append=len(begins))
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(texts)), n_passages)
    first = np.cumsum(n_passages) - n_passages
    number, total = np.arange(len(owner)) - first[owner], len(owner)
    # A passage reaches from its first word to that of the next one.
    later = number > 0
    bounds = starts[owner]
    bounds[later] = begins[(before[owner] + PASSAGE_WORDS * number)[later]]
    of_byte = np.repeat(np.arange(total), np.diff(bounds, append=len(body)))
    follows = _counts(of_byte, kind * N_KINDS + np.append(kind[1:], _KIND[10]), total, N_KINDS ** 2)
    if not len(begins):
        return np.hstack([follows, np.zeros((total, WORD_SLOTS + 2))]).astype(np.float32), owner

    in_text = np.repeat(np.arange(len(texts)), n_words)
    of_word = first[in_text] + (np.arange(len(begins)) - before[in_text]) // PASSAGE_WORDS
    place = np.minimum(np.arange(begins[0], len(body)) - np.repeat(begins, np.diff(begins, append=len(body))), 31)
    weights = np.where(in_word[begins[0]:], _WEIGHTS[place, body[begins[0]:]], np.uint64(0))
    words = np.add.reduceat(weights, begins - begins[0])
    words ^= words >> np.uint64(31)
    slots = _counts(of_word, (words % np.uint64(WORD_SLOTS)).astype(np.int64), total, WORD_SLOTS)
    n_own = np.bincount(of_word, minlength=total)
    count = np.maximum(n_own, 1)
    distinct = np.unique((of_word.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    again = (n_own - np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=total)) / count
    same = np.concatenate(([False], (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])))
    twice = np.bincount(of_word, same, minlength=total) / count
    return np.hstack([follows, slots, again[:, None], twice[:, None]]).astype(np.float32), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Gated attention over passage representations, with one output."""

    SHAPES = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attention": (HIDDEN,), "output": (HIDDEN,), "bias": (1,)}

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, seed: int = 7) -> PassageModel:
        rng = np.random.default_rng(seed)
        return cls({name: (rng.normal(size=shape) / np.sqrt(shape[0]) if len(shape) > 1 or name == "attention"
                           else np.zeros(shape)).astype(np.float32) for name, shape in cls.SHAPES.items()})

    def to_bytes(self) -> bytes:
        return b"".join(self.weights[name].astype("<f4").tobytes() for name in self.SHAPES)

    @classmethod
    def from_bytes(cls, raw: bytes) -> PassageModel:
        sizes = [int(np.prod(shape)) for shape in cls.SHAPES.values()]
        parts = np.split(np.frombuffer(raw, "<f4"), np.cumsum(sizes)[:-1])
        return cls({name: x.reshape(shape) for (name, shape), x in zip(cls.SHAPES.items(), parts)})

    def represent(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each passage's representation, content, gate and attention before weighing."""
        w = self.weights
        hidden = np.tanh(features @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        return hidden, content, gate, (content * gate) @ w["attention"]

    def pool(self, hidden: np.ndarray, attention: np.ndarray, starts: np.ndarray, owner: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages' weights, and each document's weighted sum and score."""
        weight = np.exp(attention - np.maximum.reduceat(attention, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        pooled = np.add.reduceat(weight[:, None] * hidden, starts)
        return weight, pooled, _sigmoid(pooled @ self.weights["output"] + self.weights["bias"])

    def gradients(self, features: np.ndarray, starts: np.ndarray, owner: np.ndarray, labels: np.ndarray
                  ) -> dict[str, np.ndarray]:
        """Of the mean log loss of some documents."""
        w = self.weights
        hidden, content, gate, attention = self.represent(features)
        weight, pooled, score = self.pool(hidden, attention, starts, owner)
        error = (score - labels) / len(labels)
        d_pooled = (error[:, None] * w["output"])[owner]
        d_weight = (d_pooled * hidden).sum(1)
        d_attention = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[owner])
        d_both = d_attention[:, None] * w["attention"]
        d_content, d_gate = d_both * gate * (1 - content ** 2), d_both * content * gate * (1 - gate)
        d_hidden = (weight[:, None] * d_pooled + d_content @ w["content"].T + d_gate @ w["gate"].T) * (1 - hidden ** 2)
        return {"encode": features.T @ d_hidden, "encode_bias": d_hidden.sum(0), "content": hidden.T @ d_content,
                "gate": hidden.T @ d_gate, "attention": (content * gate).T @ d_attention,
                "output": pooled.T @ error, "bias": error.sum(keepdims=True)}


def train(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> PassageModel:
    """Fit a model to documents of ``sizes`` passages each (Adam, small batches, falling rate)."""
    model, rng, step = PassageModel.fresh(), np.random.default_rng(3), 0
    moments = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in model.weights.items()}
    begins, steps = np.cumsum(sizes) - sizes, epochs * -(-len(sizes) // DOCUMENTS_PER_STEP)
    for _ in range(epochs):
        order = rng.permutation(len(sizes))
        for k in range(0, len(order), DOCUMENTS_PER_STEP):
            chosen = order[k:k + DOCUMENTS_PER_STEP]
            n = sizes[chosen]
            starts, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
            rows = np.arange(n.sum()) - starts[owner] + begins[chosen][owner]
            found = model.gradients(features[rows].astype(np.float32), starts, owner, labels[chosen])
            step += 1
            rate = LEARNING_RATE * (1 - step / (steps + 1))
            for name, slope in found.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                move = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                model.weights[name] -= (rate * (move + DECAY * model.weights[name])).astype(np.float32)
    return model


def _slices(text: bytes) -> list[bytes]:
    """A long text in parts, cut at a space where there is one."""
    parts = []
    while len(text) > BYTES_PER_STEP:
        end = text.rfind(b" ", 1, BYTES_PER_STEP)
        end = BYTES_PER_STEP if end < 0 else end
        parts.append(text[:end])
        text = text[end:]
    return parts + [text]


def _encoded(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and text numbers of all passages, in steps of bounded size."""
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in _slices(text):
            if held and size + len(part) > BYTES_PER_STEP:
                features, owner = encode_passages(held)
                yield features, np.array(owners)[owner]
                held, owners, size = [], [], 0
            held.append(part)
            owners.append(i)
            size += len(part)
    if held:
        features, owner = encode_passages(held)
        yield features, np.array(owners)[owner]


class QualityModel:
    """A fitted model, ready to score a column of texts."""

    def __init__(self, raw: bytes | None):
        self.raw = raw

    def score(self, text: str | Column) -> Column:
        """Column of scores from 0 to 1, higher for likelier good texts. Null and empty texts are one
        passage without words. A model that had no labels gives 0.5."""
        if self.raw is None:
            return F.lit(0.5)
        raw = self.raw

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            if not len(texts):
                return pa.array([], pa.float64())
            model, hidden, attention, owners = PassageModel.from_bytes(raw), [], [], []
            for features, owner in _encoded(texts.to_pylist()):
                own, _, _, weight = model.represent(features)
                hidden.append(own)
                attention.append(weight)
                owners.append(owner)
            owner = np.concatenate(owners)
            starts = np.searchsorted(owner, np.arange(len(texts)))
            return pa.array(model.pool(np.concatenate(hidden), np.concatenate(attention), starts, owner)[2]
                            .astype(np.float64))

        return scored(text_bytes(text))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        max_labelled: int = MAX_LABELLED, max_bytes: int = BYTES_PER_STEP) -> QualityModel:
    """Learn from ``labels`` (``doc_id, label``: 1 for good, 0 for bad).

    About ``max_labelled`` labelled ids are taken, spread evenly by hash, and of them the documents of at
    most ``max_bytes``. Null ids and labels are left out. An id with several labels counts as their
    largest; documents that repeat an id each count.
    """
    known = staged(labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("label").cast("int").alias("label"))
                   .dropna().groupBy("_id").agg(F.max("label").alias("label")), "labels")
    share = min(1.0, max_labelled / max(known.count(), 1))
    # The ids taken are few whatever the size of the tables, so they are sent to the documents.
    taken = F.broadcast(known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    chosen = (docs.select(F.col(doc_id).cast("long").alias("_id"), text_bytes(text).alias("body"))
              .filter(F.octet_length("body") <= max_bytes).join(taken, "_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), DOCUMENTS_PER_STEP):
                part = batch.slice(k, DOCUMENTS_PER_STEP)
                pieces = [encode_passages([body])[0].astype("<f2") for body in part["body"].to_pylist()]
                yield pa.record_batch({"_id": part["_id"], "label": part["label"],
                                       "features": [p.tobytes() for p in pieces]})

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_id", "ascending"), ("features", "ascending")])
        rows = [np.frombuffer(x, "<f2").reshape(-1, FEATURES) for x in table["features"].to_pylist()]
        model = train(np.concatenate(rows), np.array([len(r) for r in rows]), table["label"].to_numpy())
        return pa.table({"model": [model.to_bytes()]})

    encoded = chosen.mapInArrow(encode, "_id long, label int, features binary")
    found = encoded.groupBy().applyInArrow(learn, "model binary").collect()
    return QualityModel(bytes(found[0].model) if found else None)
