"""Secret scans: all rules are compiled into one automaton that reads each byte once.

The rules' expressions become one nondeterministic automaton, then a
deterministic one by subset construction, then the smallest equal one. Its
transitions are one array, so numpy moves thousands of text segments forward
together, a byte at a time. Texts are cut into segments only after bytes that no
secret can contain. The few segments that hold a secret are then read by the
rules themselves, which gives the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from re import _constants as syntax, _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.llm.common import utf8
from factsift.session import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, those of ``least`` bytes or more in ``group`` count; ``sign`` is in every one that does."""

    kind: str
    pattern: bytes
    sign: bytes
    least: int
    group: int = 0


KEY = rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
RULES = [
    Rule("assign", KEY + rb"([A-Za-z0-9+/_.=-]+)", KEY + rb"[A-Za-z0-9+/_.=-]{6}", 6, 2),
    Rule("access", rb"AKIA[A-Z0-9]+", rb"AKIA[A-Z0-9]{16}", 20),
    Rule("hex", rb"[0-9a-f]+", rb"[0-9a-f]{24}", 24),
    Rule("key_header", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    # Only where a run begins, so that a long run is gone through once.
    Rule("web_token", rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]+", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]", 1),
]
BASE = ["assign", "access", "hex"]
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


class _Nfa:
    """States with byte-set moves and free moves; state 0 begins every rule, state 1 is a find."""

    def __init__(self, patterns: tuple[bytes, ...]) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = [[], []]
        self.free: list[set[int]] = [set(), set()]
        for pattern in patterns:
            self.free[self.add(parser.parse(pattern), 0, False)].add(1)

    def state(self) -> int:
        self.moves.append([])
        self.free.append(set())
        return len(self.moves) - 1

    def add(self, items, at: int, either_case: bool) -> int:
        """Append parsed items after state ``at``; returns the state behind them."""
        for kind, value in items:
            if kind in (syntax.LITERAL, syntax.IN):
                members = [(kind, value)] if kind is syntax.LITERAL else value
                chars = {c for k, v in members for c in ([v] if k is syntax.LITERAL else range(v[0], v[1] + 1))}
                if either_case:
                    chars |= {ord(x) for c in chars if chr(c).isalpha() for x in (chr(c).lower(), chr(c).upper())}
                new = self.state()
                self.moves[at].append((frozenset(chars), new))
                at = new
            elif kind is syntax.SUBPATTERN:
                at = self.add(value[3], at, either_case or bool(value[1] & re.IGNORECASE))
            elif kind is syntax.BRANCH:
                new = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, either_case)].add(new)
                at = new
            elif kind is syntax.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, either_case)
                first = self.state()
                self.free[at].add(first)
                if most is syntax.MAXREPEAT:
                    self.free[self.add(inner, first, either_case)].add(first)
                    at = first
                else:
                    at = self.state()
                    self.free[first].add(at)
                    for _ in range(most - least):
                        first = self.add(inner, first, either_case)
                        self.free[first].add(at)
            else:
                raise ValueError(f"a rule uses {kind}, which this automaton doesn't know")
        return at

    def reach(self, state: int) -> int:
        """The states that free moves lead to, as a bit set."""
        seen, todo = {state}, [state]
        while todo:
            new = self.free[todo.pop()] - seen
            seen |= new
            todo += new
        return sum(1 << s for s in seen)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + classes[byte]]`` is the next state; states are multiples of the number of classes."""

    classes: np.ndarray
    moves: np.ndarray
    start: int
    found: int
    resets: np.ndarray


@lru_cache(maxsize=8)
def compile_rules(patterns: tuple[bytes, ...]) -> Automaton:
    """The smallest automaton that ends in state ``found`` if any pattern occurs in what it reads."""
    nfa = _Nfa(patterns)
    reach = [nfa.reach(s) for s in range(len(nfa.moves))]
    sets = list(dict.fromkeys(chars for moves in nfa.moves for chars, _ in moves))
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.int32)
    examples = [int(np.argmax(classes == k)) for k in range(len(kinds))]
    step = [[0] * len(examples) for _ in nfa.moves]
    for state, moves in enumerate(nfa.moves):
        for k, b in enumerate(examples):
            for chars, to in moves:
                if b in chars:
                    step[state][k] |= reach[to]
    numbers, table = {2: 0, reach[0]: 1}, []
    for states in (todo := [2, reach[0]]):
        row = []
        for k in range(len(examples)):
            after, left = reach[0], states
            while left:
                low = left & -left
                after |= step[low.bit_length() - 1][k]
                left ^= low
            after = 2 if after & 2 or states == 2 else after  # once found, it stays found
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    moves = np.array(table)
    groups, count = (np.arange(len(moves)) > 0).astype(int), 2
    while True:  # states stay together while their moves lead to the same groups
        _, groups_now = np.unique(np.column_stack([groups, groups[moves]]), axis=0, return_inverse=True)
        if groups_now.max() + 1 == count:
            break
        groups, count = groups_now.ravel(), int(groups_now.max()) + 1
    _, members = np.unique(groups, return_index=True)
    small = groups[moves[members]]
    start, found = int(groups[1]), int(groups[0])
    others = np.arange(count) != found
    resets = (small[others] == start).all(axis=0)[classes]
    width = len(examples)
    return Automaton(classes, (small * width).ravel().astype(np.int32), start * width, found * width, resets)


def suspicious(data: np.ndarray, ends: np.ndarray, automaton: Automaton, step: int = 512, lanes: int = 4096) -> Iterator[tuple[int, int]]:
    """Segments (start, end) of the texts in ``data`` that hold what a rule looks for."""
    resets = np.flatnonzero(automaton.resets[data]) + 1
    cuts = np.searchsorted(resets, np.arange(0, len(data), step))
    cuts = np.unique(np.concatenate([ends, resets[cuts[cuts < len(resets)]]]))
    lengths = np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    classes = automaton.classes[data]
    for at in range(0, len(order), lanes):
        lane = order[at : at + lanes]
        place, left = cuts[lane], lengths[lane]
        state = np.full(len(lane), automaton.start, np.int32)
        live = len(lane) - np.searchsorted(left[::-1], np.arange(left[0]), side="right")
        for active in live.tolist():
            state[:active] = automaton.moves[state[:active] + classes[place[:active]]]
            place[:active] += 1
        for k in lane[state == automaton.found].tolist():
            yield int(cuts[k]), int(cuts[k + 1])


class _CodePoints:
    """How many code points begin before a place in UTF-8 bytes, from a count every 4,096 bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.starts = (data & 0xC0) != 0x80
        self.blocks = np.append(0, np.cumsum(np.add.reduceat(self.starts, np.arange(0, len(data), 4096), dtype=np.int64))) if len(data) else [0]

    def before(self, place: int) -> int:
        return int(self.blocks[place >> 12]) + int(np.count_nonzero(self.starts[place >> 12 << 12 : place]))


def _scan(batches: Iterator[pa.RecordBatch], rules: list[Rule], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    patterns = [(k, rule, re.compile(rule.pattern)) for k, rule in enumerate(rules)]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, ends = utf8(batch.column(1))
        data, ends = data[ends[0] : ends[-1]], ends - ends[0]
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
        points = _CodePoints(data)
        for start, end in suspicious(data, ends, automaton) if len(data) else ():
            row = int(np.searchsorted(ends, start, side="right")) - 1
            before = points.before(int(ends[row]))
            text = data[start:end].tobytes()
            for k, rule, pattern in patterns:
                for found in pattern.finditer(text):
                    if len(found[rule.group]) >= rule.least:
                        first = points.before(start + found.start()) - before
                        spans[row].append((first, k, first + len(found[0])))
        rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(row)] for row in spans]
        yield pa.record_batch([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Secrets in each row of ``docs``: doc_id, spans (kind, start, end), by start and then in the rules' order.

    ``docs`` needs doc_id and text; other columns are ignored, and a null text counts as empty.
    Offsets count code points. Matches of one rule are leftmost and don't overlap.
    """
    scan = partial(_scan, rules=rules, automaton=compile_rules(tuple(rule.sign for rule in rules)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans {SPANS}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of their places, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *map(of, BASE), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
