"""Secret scanning: credentials and keys in texts, found by one automaton.

The joint automaton of all rules reads every byte once and marks the lines
that can hold a secret. Only those lines are matched rule by rule, which fixes
the exact spans; no rule matches across a line end.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.automaton import Automaton, Rule, Run

_QUOTE, _SPACES, _VALUE = Run("\"'", 0, 1), Run(" ", 0), Run("A-Za-z0-9+/_.=-")

#: Rules in the order in which spans with the same start are listed. The first
#: three are the basic kinds; the others are token formats of public services.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        (_QUOTE, _SPACES, Run(":=", 1, 1), _SPACES, _QUOTE, _VALUE),
        shortest=6,
        any_case=True,
    ),
    Rule("access", ("AKIA",), (Run("A-Z0-9"),), shortest=16),
    Rule("hex", ("",), (Run("0-9a-f"),), shortest=24),
    Rule("forge", ("ghp_", "gho_", "ghs_"), (Run("A-Za-z0-9"),), shortest=36),
    Rule("chat", ("xoxb-", "xoxp-", "xoxa-"), (Run("A-Za-z0-9-"),), shortest=10),
    Rule("private_key", ("-----BEGIN ",), (Run("A-Z ", 0), Run("-", 5, 5))),
)
BASIC_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind:string,start:int,end:int>>"

_automaton = functools.cache(Automaton)


def _line_spans(line: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, str, int]]:
    return [
        (match.start(), order, rule.kind, match.end())
        for order, rule in enumerate(rules)
        for match in rule.expression().finditer(line)
        if len(match[1]) >= rule.shortest
    ]


def _scan(texts: pa.Array, automaton: Automaton, rules: tuple[Rule, ...]) -> list[list]:
    """Spans of each text, by start and then by the order of the rules."""
    encoded = [text.encode() for text in texts.to_pylist()]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    begins = np.cumsum([0, *map(len, encoded)])
    hits = automaton.find(data)
    found: list[list] = [[] for _ in encoded]
    if not len(hits):
        return found
    lines = np.union1d(np.flatnonzero(data == 10) + 1, begins)
    for line in np.unique(np.searchsorted(lines, hits, "right") - 1).tolist():
        begin = int(lines[line])
        end = int(lines[line + 1]) if line + 1 < len(lines) else len(data)
        row = int(np.searchsorted(begins, begin, "right")) - 1
        ahead = data[begins[row] : begin]
        shift = int(np.count_nonzero((ahead & 0xC0) != 0x80))  # in characters
        spans = _line_spans(data[begin:end].tobytes().decode(), rules)
        found[row] += [
            {"kind": kind, "start": start + shift, "end": stop + shift}
            for start, _, kind, stop in sorted(spans)
        ]
    return found


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``secrets`` of every whole text: kind, start and end (exclusive) in
    characters, by start and then in the order of ``rules``.

    Matches of one kind never overlap; those of different kinds may. A null
    text has none. Of the other columns only those in ``keep`` are returned.
    """
    kept = docs.select(
        F.coalesce(F.col(text_column), F.lit("")).alias("_scanned"), id_column, *keep
    )
    automaton = _automaton(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        for batch in batches:
            found = [
                spans
                for i in range(0, batch.num_rows, 2048)
                for spans in _scan(batch.column(0).slice(i, 2048), automaton, rules)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.list_(kind))],
                names=[*batch.schema.names[1:], "secrets"],
            )

    fields = [
        f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema[1:]
    ]
    return kept.mapInArrow(scan, ", ".join([*fields, f"secrets {SPANS}"]))


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans that are of one of some kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap or
    touch give one mark. Without spans the text stays as it is."""
    pieces = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda before, span: F.when(
            (span["start"] > before["at"]) | (before["at"] == 0),
            F.struct(
                F.concat(
                    before["done"],
                    F.substring(text, before["at"] + 1, span["start"] - before["at"]),
                    F.lit(mark),
                ).alias("done"),
                span["end"].alias("at"),
            ),
        ).otherwise(
            F.struct(
                before["done"].alias("done"),
                F.greatest(before["at"], span["end"]).alias("at"),
            )
        ),
        lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, pieces).otherwise(text)
