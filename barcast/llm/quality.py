"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Each
passage is encoded from the mix of its characters and how often it repeats
itself. A gated attention layer learns from the document labels which passages
matter; the document's score comes from the attention-weighted mean of its
passage representations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.labelled import training_texts

#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000
PASSAGE_WORDS = 64
HIDDEN = 12
EPOCHS = 60
BAGS_AT_ONCE = 256

#: Kinds of bytes whose shares describe a passage.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".,", b"!?", b"#$%&*+<=>@^_|~{}\\", b";:'\"()[]/-`")
_KIND = np.full(256, len(KINDS), np.int64)
for _number, _kind in enumerate(KINDS):
    _KIND[list(_kind)] = _number
_KIND[128:] = len(KINDS) + 1
#: The shares, then distinct words, words equal to the one before, word length.
FEATURES = len(KINDS) + 2 + 3


def passages(text: str) -> np.ndarray:
    """One row of features per passage of 64 words; an empty text has one."""
    words = text.split()
    starts = range(0, max(len(words), 1), PASSAGE_WORDS)
    parts = [words[i : i + PASSAGE_WORDS] for i in starts]
    encoded = [" ".join(part).encode() for part in parts]
    sizes = np.array(list(map(len, encoded)))
    owner = np.repeat(np.arange(len(parts)) * (len(KINDS) + 2), sizes)
    kinds = _KIND[np.frombuffer(b"".join(encoded), np.uint8)]
    shares = np.bincount(owner + kinds, minlength=len(parts) * (len(KINDS) + 2))
    counts = np.array([max(len(part), 1) for part in parts])
    distinct = np.array([len(set(part)) for part in parts])
    repeated = np.array([sum(map(str.__eq__, part, part[1:])) for part in parts])
    return np.column_stack(
        [
            shares.reshape(len(parts), -1) / np.maximum(sizes, 1)[:, None],
            distinct / counts,
            repeated / counts,
            np.minimum(sizes / counts, 20) / 20,
        ]
    )


@dataclass(frozen=True)
class Model:
    """Weights of the encoder, the gated attention and the output."""

    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray  # (features + 1, hidden)
    content: np.ndarray  # (hidden, hidden), through tanh
    gate: np.ndarray  # (hidden, hidden), through a sigmoid
    attention: np.ndarray  # (hidden,)
    output: np.ndarray  # (hidden + 1,)

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability that each bag of passages is a good document."""
        x = (np.concatenate(bags) - self.mean) / self.scale
        weights = self.encoder, self.content, self.gate, self.attention, self.output
        return _forward(np.column_stack([x, np.ones(len(x))]), _starts(bags), weights)[0]


def _starts(bags: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, bags)])[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, starts: np.ndarray, weights: tuple) -> tuple:
    encoder, content, gate, attention, output = weights
    sizes = np.diff([*starts, len(x)])
    hidden = np.tanh(x @ encoder)
    told, open_ = np.tanh(hidden @ content), _sigmoid(hidden @ gate)
    raw = (told * open_) @ attention
    share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    share /= np.repeat(np.add.reduceat(share, starts), sizes)
    bag = np.add.reduceat(share[:, None] * hidden, starts)
    score = _sigmoid(bag @ output[:-1] + output[-1])
    return score, bag, share, hidden, told, open_, sizes


def _gradients(x: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: tuple) -> tuple:
    """Gradients of the mean cross-entropy with respect to each weight."""
    encoder, content, gate, attention, output = weights
    score, bag, share, hidden, told, open_, sizes = _forward(x, starts, weights)
    error = (score - labels) / len(labels)
    of_output = np.append(bag.T @ error, error.sum())
    of_bag = np.repeat(error[:, None] * output[:-1], sizes, axis=0)
    pull = (of_bag * hidden).sum(axis=1)
    of_raw = share * (pull - np.repeat(np.add.reduceat(share * pull, starts), sizes))
    of_attention = (told * open_).T @ of_raw
    of_told = of_raw[:, None] * attention * open_ * (1 - told**2)
    of_open = of_raw[:, None] * attention * told * open_ * (1 - open_)
    of_hidden = share[:, None] * of_bag + of_told @ content.T + of_open @ gate.T
    of_encoder = x.T @ (of_hidden * (1 - hidden**2))
    return of_encoder, hidden.T @ of_told, hidden.T @ of_open, of_attention, of_output


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fits all weights together by Adam; the same input gives the same model.

    If all labels are equal, every score is near that label.
    """
    everything = np.concatenate(bags)
    mean, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-3
    bags = [np.column_stack([(b - mean) / scale, np.ones(len(b))]) for b in bags]
    random = np.random.default_rng(seed)
    shapes = (FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)
    weights = [random.normal(0, 0.3, shape) for shape in shapes]
    first, second = ([np.zeros(s) for s in shapes] for _ in range(2))
    step = 0
    for epoch in range(max(EPOCHS, 400 * BAGS_AT_ONCE // len(bags))):
        order = random.permutation(len(bags))
        for i in range(0, len(order), BAGS_AT_ONCE):
            chosen = order[i : i + BAGS_AT_ONCE]
            part = [bags[k] for k in chosen]
            step += 1
            slopes = _gradients(np.concatenate(part), _starts(part), labels[chosen], tuple(weights))
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                near = first[k] / (1 - 0.9**step), second[k] / (1 - 0.999**step)
                weights[k] = weights[k] - 0.01 * near[0] / (np.sqrt(near[1]) + 1e-8)
    return Model(mean, scale, *weights)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fits a model on at most ``most`` labelled documents outside the held-out
    fold. Only their passage features come to the driver, whole texts never.
    Without examples every document is as good as not.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(text).astype("<f4").tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(1)], names=["bag", "label"]
            )

    examples = training_texts(docs, labels, "quality", most)
    rows = examples.mapInArrow(encode, "bag binary, label int").collect()
    if not rows:
        rows = [{"bag": np.zeros(FEATURES, "<f4").tobytes(), "label": 0.5}]
    rows.sort(key=lambda row: (row["bag"], row["label"]))  # any order gives one model
    bags = [np.frombuffer(row["bag"], "<f4").reshape(-1, FEATURES).astype(float) for row in rows]
    return fit(bags, np.array([row["label"] for row in rows], float))


def score(
    docs: DataFrame, model: Model, text_column: str = "text", output: str = "score"
) -> DataFrame:
    """Adds the quality of every whole text, from 0 (bad) to 1 (good). A null
    text scores like an empty one. A column named ``output`` is replaced.
    """

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        found = texts.fillna("").tolist()
        parts = (found[i : i + 512] for i in range(0, len(found), 512))
        return pd.Series(np.concatenate([model.score([passages(t) for t in part]) for part in parts]))

    return docs.withColumn(output, quality(F.col(text_column)))
