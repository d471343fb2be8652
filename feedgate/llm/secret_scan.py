"""Secrets in texts: all rules as one deterministic automaton, one pass over the bytes.

The combined automaton says at which byte a match of which rule is complete. From there the
rule's own small automata find where the match begins and how far it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.automaton import Automaton, compile_patterns, parse
from feedgate.llm.text import text_batches


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. ``tail`` is the pattern of the secret value at the end of a match."""

    kind: str
    pattern: str
    tail: str = ""
    ignore_case: bool = False
    min_length: int = 1         # of the whole match
    min_tail: int = 0           # of the value


# Where a match is too short, the text goes on behind it; the parts of a match that fell
# short are not tried again.
DEFAULT_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
               "[A-Za-z0-9+/_.=-]+", ignore_case=True, min_tail=6),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", "gh[opsu]_[A-Za-z0-9]+", min_length=40),
)


class SecretScanner:
    """Finds the leftmost longest non-overlapping matches of every rule."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        trees = [parse(r.pattern + r.tail, r.ignore_case) for r in rules]
        self.all = compile_patterns(trees, search=True)
        self.forward = [compile_patterns([t]) for t in trees]
        self.backward = [compile_patterns([t], reverse=True) for t in trees]
        self.head = [compile_patterns([parse(r.pattern, r.ignore_case)]) if r.tail else None for r in rules]

    @staticmethod
    def _reach(a: Automaton, data: bytes) -> int:
        """Length of the longest match at the start of ``data``, or -1."""
        state, moves, longest = a.start, a.moves, -1
        for i, c in enumerate(data):
            state = moves[state + a.classes[c]]
            if state >= a.accepting:
                longest = i + 1
            elif state == a.dead:
                break
        return longest

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) in bytes, by start and rule."""
        a, found, done = self.all, [], [0] * len(self.rules)
        moves, accepting, state = a.moves, a.accepting, a.start
        for at, c in enumerate(data.translate(a.classes)):
            state = moves[state + c]
            if state >= accepting:
                for k in a.rules[state]:
                    if at < done[k]:
                        continue
                    back = self._reach(self.backward[k], memoryview(data)[done[k]:at + 1][::-1])
                    if back < 1:
                        continue
                    start = at + 1 - back
                    end = start + self._reach(self.forward[k], memoryview(data)[start:])
                    done[k] = end
                    rule = self.rules[k]
                    value = end - start - self._reach(self.head[k], memoryview(data)[start:end]) if rule.tail else 0
                    if end - start >= rule.min_length and value >= rule.min_tail:
                        found.append((start, end, k))
        return sorted(found, key=lambda x: (x[0], x[2]))


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Per row doc_id and secrets, an array of (kind, start, end, value) by start and rule order.

    Positions count code points from 0, the end exclusive. Null and empty texts have an empty
    array; equal rows each give one.
    """
    ids = documents.schema[doc_id].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in text_batches(batches):
            rows = []
            for t in batch.column("text").to_pylist():
                data, spans, at, place = (t or "").encode("utf-8", "surrogatepass"), [], 0, 0
                for start, end, k in scanner.scan(data):
                    place += len(data[at:start].decode("utf-8", "ignore"))
                    at = start
                    value = data[start:end].decode("ascii")
                    spans.append({"kind": rules[k].kind, "start": place, "end": place + len(value), "value": value})
                rows.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))],
                                             names=["doc_id", "secrets"])

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, f"doc_id {ids}, secrets array<struct<kind: string, start: bigint, end: bigint, value: string>>")
