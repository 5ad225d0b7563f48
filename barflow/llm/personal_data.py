"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find emails, IP addresses, card numbers and phone numbers.  The
field then labels every other mention that resembles one.  Its nodes are a
text's mentions; neighbours share a chain potential, and mentions that repeat
or resemble each other, however far apart, share a skip potential.  Loopy
message passing spreads what the patterns are sure of, so a number that is
written differently further on gets the same label.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import map_batches, sampled_documents

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = len(KINDS) + 1

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
THREE_PARTS = re.compile(r"\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MENTION = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def _before(text: str, at: int, floor: int, allowed: frozenset[str]) -> int:
    """Where the run of allowed characters that ends at ``at`` starts, not before ``floor``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _anchored(text: str, pattern: re.Pattern, allowed: frozenset[str]):
    """Leftmost matches of a run of allowed characters and the pattern behind it.

    Searching for the pattern first keeps long runs without it linear.
    """
    end = position = 0
    while match := pattern.search(text, position):
        start = _before(text, match.start(), end, allowed)
        if start < match.start():
            end = position = match.end()
            yield start, end
        else:
            position = match.start() + 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def base_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches per kind that do not overlap, less those that fail the kind's test."""
    spans = []
    if "@" in text:
        spans += [(start, 0, end) for start, end in _anchored(text, DOMAIN, LOCAL)]
    if DIGIT.search(text):
        spans += [(start, 1, end) for start, end in _anchored(text, THREE_PARTS, frozenset("0123456789"))
                  if all(map(_small, text[start:end].split(".")))]
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 14:
                digits = _digits(match[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((match.start(), 2, match.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


FEATURES = 12


def _features(mention: str) -> list[float]:
    digits = _digits(mention)
    parts = mention.split(".")
    number = "@" not in mention
    return [1.0, "@" in mention, bool(DOMAIN.search(mention)), number and mention[0] == "+",
            number and len(digits) < 10, number and 10 <= len(digits) <= 13, number and 14 <= len(digits) <= 19,
            number and len(digits) > 19, number and 14 <= len(digits) <= 19 and passes_luhn(digits),
            number and len(parts) == 4 and all(p.isdigit() for p in parts),
            number and not mention.isdigit(), number and "(" in mention]


def _likeness(mention: str) -> list[str]:
    """Keys that repeated or similar mentions share: the letters and digits alone, and a number's last eight digits."""
    if "@" in mention:
        return [re.sub(r"[^a-z0-9]", "", mention.lower())]
    digits = _digits(mention)
    return [digits, "~" + digits[-8:]]


class Mentions:
    """The nodes and links of the texts in a batch."""

    def __init__(self):
        self.places: list[tuple[int, int, int]] = []  # text, start, end
        self.features: list[list[float]] = []
        self.known: list[int] = []  # the kind a pattern found there, or OTHER
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, number: int, text: str, base: list[Span]) -> None:
        if not ("@" in text or DIGIT.search(text)):
            return
        last, latest, at = None, {}, 0
        for match in MENTION.finditer(text):
            node = len(self.places)
            while at < len(base) and base[at][2] <= match.start():
                at += 1
            touching = [s for s in base[at:at + 4] if s[0] < match.end() and s[2] > match.start()]
            self.places.append((number, match.start(), match.end()))
            self.features.append(_features(match[0]))
            self.known.append(touching[0][1] if touching else OTHER)
            if last is not None:
                self.chain.append((last, node))
            linked = set()
            for key in _likeness(match[0]):
                if key in latest and latest[key] not in linked:
                    linked.add(latest[key])
                    self.skip.append((latest[key], node))
                latest[key] = node
            last = node


class SkipChainField:
    """Weights of the mention features and the potentials of chain and skip links."""

    def __init__(self):
        self.unary = np.zeros((FEATURES, LABELS))
        self.chain = np.zeros((LABELS, LABELS))
        # Before any training, similar mentions tend to agree.
        self.prior_skip = np.eye(LABELS) * 6.0
        self.skip = self.prior_skip.copy()

    def fit(self, mentions: Mentions, steps: int = 200, rate: float = 0.5, decay: float = 0.02) -> SkipChainField:
        """Maximise the pseudo-likelihood of the patterns' labels, each given those of its linked mentions."""
        if not mentions.known:
            return self
        x, y = np.array(mentions.features, float), np.array(mentions.known)
        goal = np.eye(LABELS)[y]
        links = [(np.array(e, int).reshape(-1, 2), name) for e, name in ((mentions.chain, "chain"), (mentions.skip, "skip"))]
        for _ in range(steps):
            scores = x @ self.unary
            for ends, name in links:
                table = getattr(self, name)
                np.add.at(scores, ends[:, 0], table[:, y[ends[:, 1]]].T)
                np.add.at(scores, ends[:, 1], table[y[ends[:, 0]]])
            chance = np.exp(scores - scores.max(1, keepdims=True))
            error = goal - chance / chance.sum(1, keepdims=True)
            self.unary += rate * (x.T @ error / len(y) - decay * self.unary)
            for ends, name in links:
                slope = error[ends[:, 0]].T @ goal[ends[:, 1]] + goal[ends[:, 0]].T @ error[ends[:, 1]]
                prior = self.prior_skip if name == "skip" else 0
                table = getattr(self, name)
                table += rate * (slope / len(y) - decay * (table - prior))
        return self

    def beliefs(self, mentions: Mentions, tolerance: float = 1e-3) -> np.ndarray:
        """Label probabilities after damped sum-product message passing; what patterns found is held fixed.

        Messages pass until none changes by more than ``tolerance``.  News
        travels one link a round, so where loops keep them from settling they
        end after as many rounds as there are links.
        """
        local = np.array(mentions.features, float) @ self.unary
        known = np.array(mentions.known)
        local[known != OTHER] = -50.0
        local[known != OTHER, known[known != OTHER]] = 50.0
        ends = np.array(mentions.chain + mentions.skip, int).reshape(-1, 2)
        tables = np.concatenate([np.repeat(self.chain[None], len(mentions.chain), 0),
                                 np.repeat(self.skip[None], len(mentions.skip), 0)])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), LABELS))
        for _ in range(len(source)):
            total = local.copy()
            np.add.at(total, target, messages)
            out = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + tables, axis=1)
            change = 0.5 * (out - out.max(1, keepdims=True) - messages)
            messages += change
            if np.abs(change).max() < tolerance:
                break
        np.add.at(local, target, messages)
        chance = np.exp(local - local.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def trained_field(docs: DataFrame, sample: int = 10_000) -> SkipChainField:
    """A field fitted to what the patterns find in about ``sample`` documents.

    Tasks send the mentions' features, labels and links, never the texts.
    """
    def described(batches):
        link = pa.list_(pa.list_(pa.int32()))
        kinds = {"features": pa.list_(pa.list_(pa.float32())), "known": pa.list_(pa.int32()), "chain": link, "skip": link}
        for batch in batches:
            found = []
            for value in batch.column(0):
                text, mentions = value.as_py(), Mentions()
                mentions.add(0, text, base_spans(text))
                found.append(mentions)
            yield pa.RecordBatch.from_arrays(
                [pa.array([getattr(m, name) for m in found], kind) for name, kind in kinds.items()], list(kinds))

    texts = sampled_documents(docs, sample).where(F.col("text").rlike("[0-9@]")).select("text")
    rows = map_batches(texts, described, "features array<array<float>>, known array<int>, "
                                         "chain array<array<int>>, skip array<array<int>>").where("size(known) > 0")
    every = Mentions()
    for features, known, *links in sorted(map(tuple, rows.collect())):
        first = len(every.known)
        every.features += features
        every.known += known
        for all_links, own in zip((every.chain, every.skip), links):
            all_links += [(a + first, b + first) for a, b in own]
    return SkipChainField().fit(every)


def personal_data(docs: DataFrame, field: SkipChainField, certainty: float = 0.9) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans of every document, as arrays of (start, kind, end).

    Places count code points, ends are exclusive, kinds are numbered as in
    KINDS.  Added spans touch no base span.  A null text has none.
    """
    def labelled(batches):
        for batch in batches:
            base, mentions = [], Mentions()
            added: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            for number, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                base.append(base_spans(text))
                mentions.add(number, text, base[-1])
            if mentions.places:
                beliefs = field.beliefs(mentions)
                for (number, start, end), known, chance in zip(mentions.places, mentions.known, beliefs):
                    kind = int(chance.argmax())
                    if known == OTHER and kind != OTHER and chance[kind] >= certainty:
                        added[number].append((start, kind, end))
            span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
            columns = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in spans] for spans in part], pa.list_(span))
                       for part in (base, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "added"])

    spans = "array<struct<start:int,kind:int,end:int>>"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), labelled,
                       f"doc_id long, base {spans}, added {spans}")
