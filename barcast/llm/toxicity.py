"""Toxicity scores from a weighted finite-state grammar of clauses.

Every word is read as one symbol: an insult of some strength, a threat, a
target, a negation, a verb of reported speech, the end of a clause, or any
other word. Small transducers for each role are composed into one machine that
reads a clause and says what it amounts to: "you are no idiot" and "they said
idiot" are other outcomes than a plain insult. A logistic model weighs how often
each outcome occurs in a document.

The insults are learned from labelled documents as word beginnings that occur
far more often in toxic ones; the other roles are short word lists.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.labelled import logistic_fit, training_texts

#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Word beginnings that an insult lexicon holds, at most; the strongest stay.
LEXICON_SIZE = 2_000
#: Least likelihood ratio statistic of a word beginning that counts as learned.
SIGNIFICANT = 20.0
STEM_LENGTHS = (4, 5, 6, 7, 8)
WORDS_REMEMBERED = 400_000

NEGATIONS = {"not", "no", "never", "isn't", "aren't", "nicht", "kein", "keine", "jamais", "nunca"}
REPORTING = {"said", "says", "called", "wrote", "sagte", "schrieb", "disait", "écrit", "dijo"}
TARGETS = {"you", "you're", "your", "they", "he", "she", "du", "ihr", "tu", "vous", "usted"}
THREATS = {"kill", "hurt", "destroy", "beat", "töten", "tuer", "matar"}

# Symbols of a clause.
OTHER, END, NEGATION, REPORT, TARGET, THREAT, INSULT, STRONG = range(8)


@dataclass(frozen=True)
class Transducer:
    """Moves from state to state on some symbols and stays on the others; the
    state at the end of a clause is its output."""

    moves: dict[tuple[int, int], int]

    def next(self, state: int, symbol: int) -> int:
        return self.moves.get((state, symbol), state)


# A negation or report reaches over the next few words only, so those two count
# down from 4; once an insult has been read within reach they stay in state 5.
def _reaching(symbol: int) -> Transducer:
    moves = {(state, symbol): 4 for state in range(5)}
    for state in range(1, 5):
        moves |= {(state, s): state - 1 for s in (OTHER, TARGET, NEGATION, REPORT) if s != symbol}
        moves |= {(state, s): 5 for s in (INSULT, STRONG, THREAT)}
    return Transducer(moves)


ROLES = (
    Transducer({(0, INSULT): 1, (0, STRONG): 2, (1, STRONG): 2}),
    Transducer({(0, THREAT): 1}),
    Transducer({(0, TARGET): 1}),
    _reaching(NEGATION),
    _reaching(REPORT),
)


def outcome(state: tuple[int, ...]) -> int | None:
    """What a clause amounts to, given the end state of each role."""
    insult, threat, target, negated, reported = state
    if not insult and not (threat and target):
        return None
    if negated == 5 or reported == 5:
        return 0 if insult < 2 else 1
    if threat and target:
        return 2
    return 2 + insult + 2 * (target and insult > 0)


OUTCOMES = 7
#: Those with a strong insult or a threat.
SEVERE = [1, 2, 4, 6]
#: Weights before any example was seen: denied or quoted insults count less,
#: threats at a target count as they are. The last is any severe outcome.
PRIOR = (-1.0, -1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 3.0)


class Grammar:
    """The composition of the roles: one table over their joint states."""

    def __init__(self, roles: tuple[Transducer, ...] = ROLES):
        start = (0,) * len(roles)
        numbers, waiting, self.table = {start: 0}, [start], []
        for state in waiting:
            row = []
            for symbol in range(STRONG + 1):
                new = tuple(r.next(s, symbol) for r, s in zip(roles, state, strict=True))
                if new not in numbers:
                    numbers[new] = len(numbers)
                    waiting.append(new)
                row.append(numbers[new])
            self.table.append(row)
        self.outcomes = [outcome(state) for state in waiting]

    def clauses(self, symbols: bytes) -> list[int]:
        """How many clauses of a text have each outcome."""
        counts = [0] * OUTCOMES
        for clause in symbols.split(bytes([END])):
            if clause and max(clause) >= THREAT:
                state = 0
                for symbol in clause:
                    state = self.table[state][symbol]
                if (result := self.outcomes[state]) is not None:
                    counts[result] += 1
        return counts


class _Words(dict):
    """The symbols of a word as written, with the end of a clause after it."""

    def __init__(self, stems: dict[str, int]):
        self._stems = stems

    def __missing__(self, word: str) -> bytes:
        bare = word.strip(".,;:!?()[]\"'*#$%&|…¡¿«»")
        lists = ((NEGATIONS, NEGATION), (REPORTING, REPORT), (TARGETS, TARGET), (THREATS, THREAT))
        symbol = next((s for words, s in lists if bare in words), OTHER)
        for length in STEM_LENGTHS:
            symbol = max(symbol, self._stems.get(bare[:length], 0))
        ends = bool(word) and word[-1] in ".,;:!?"
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = symbols = bytes([symbol, END] if ends else [symbol])
        return symbols


@dataclass(frozen=True)
class Model:
    """Learned word beginnings with their symbols, and the outcome weights."""

    stems: dict[str, int]
    weights: tuple[float, ...]


def _features(texts: list[str], grammar: Grammar, words: _Words) -> np.ndarray:
    """Per text, how much of each outcome there is (logarithms of counts), and
    whether there is a severe one."""
    look_up = words.__getitem__
    counts = [
        grammar.clauses(b"".join(map(look_up, text.lower().replace("\n", " . ").split())))
        for text in texts
    ]
    found = np.array(counts, float).reshape(-1, OUTCOMES)
    return np.column_stack([np.log1p(found), found[:, SEVERE].any(axis=1)])


def _fingerprints(words: list[str]) -> tuple[int, int]:
    """Two minimum hashes of word pairs, equal for most near copies."""
    hashes = [zlib.crc32(f"{a} {b}".encode()) for a, b in pairwise(words)] or [0]
    return min(hashes), max(hashes)


def _learn_stems(examples: DataFrame) -> dict[str, int]:
    """Word beginnings that mark toxic texts, as insults or strong ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for text, label in rows:
                words = {w.strip(".,;:!?") for w in text.lower().split()}
                seen[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) > 3})
        stems = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(stems), 50_000):
            part = stems[i : i + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"stem": part, "clean": [seen[0][s] for s in part], "toxic": [seen[1][s] for s in part]}
            )

    clean_all, toxic_all = (
        examples.agg(F.sum(1 - F.col("label")), F.sum("label")).first() or (0, 0)
    )
    if not clean_all or not toxic_all:
        return {}
    totals = F.lit(float(toxic_all)), F.lit(float(clean_all))
    share = totals[0] / (totals[0] + totals[1])
    both = F.col("toxic") + F.col("clean")
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    )
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    found = (
        examples.select("text", "label")
        .mapInArrow(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3) & (F.length("stem") > 3))
        .select("stem", odds.alias("odds"), ratio.alias("ratio"))
        .where((F.col("odds") > math.log(10)) & (F.col("ratio") > SIGNIFICANT))
        .orderBy(F.desc("ratio"), "stem")
        .limit(LEXICON_SIZE)
        .collect()
    )
    return {r["stem"]: STRONG if r["odds"] > math.log(50) else INSULT for r in found}


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learns insults and outcome weights from at most ``most`` labelled
    documents outside the held-out fold. Near copies count once, so a text that
    was copied often doesn't turn its own words into insults.

    Without toxic or without clean examples there are no insults, and only
    threats raise a score.
    """
    examples = training_texts(docs, labels, "toxic", most)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_fingerprints(t.lower().split()) for t in batch.column(0).to_pylist()]
            for i, name in enumerate(("low", "high")):
                batch = batch.append_column(name, pa.array([m[i] for m in marks], pa.int64()))
            yield batch

    single = (
        examples.mapInArrow(mark, "text string, label int, low long, high long")
        .groupBy("low", "label")
        .agg(F.min_by(F.struct("text", "high"), F.struct("high", "text")).alias("one"))
        .groupBy("one.high", "label")
        .agg(F.min("one.text").alias("text"))
        .select("text", "label")
        .persist()
    )
    try:
        stems = _learn_stems(single)
        kind = "features array<double>, label int"
        rows = single.mapInArrow(_featurised(stems), kind).collect()
    finally:
        single.unpersist()
    x = np.array([row["features"] for row in rows]).reshape(-1, len(PRIOR))
    y = np.array([row["label"] for row in rows], float)
    if not 0 < y.sum() < len(y):
        return Model(stems, (*PRIOR, -4.0))
    return Model(stems, tuple(logistic_fit(x, y, np.array(PRIOR)).tolist()))


def _featurised(stems: dict[str, int]):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, words = Grammar(), _Words(stems)
        for batch in batches:
            features = _features(batch.column(0).to_pylist(), grammar, words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(features.tolist(), pa.list_(pa.float64())), batch.column(1)],
                names=["features", "label"],
            )

    return convert


def score(
    docs: DataFrame, model: Model, text_column: str = "text", output: str = "score"
) -> DataFrame:
    """Adds the toxicity of every whole text, from 0 to 1. A null text scores
    like an empty one. A column that is already named ``output`` is replaced.
    """
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar, words = Grammar(), _Words(model.stems)
        for texts in batches:
            x = _features(texts.fillna("").tolist(), grammar, words)
            raw = np.clip(x @ weights[:-1] + weights[-1], -30, 30)
            yield pd.Series(1 / (1 + np.exp(-raw)))

    return docs.withColumn(output, toxicity(F.col(text_column)))
