"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the
cells' token weights until each of the three marginals meets its target; a
document is then sampled with its cell's calibrated probability.  The token
budget sets how much is kept, so a rare value cannot thin out the others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches, text_or_empty

TOPICS = 16
WORD_BUCKETS = 1024
MARGINS = ("source", "lang", "topic")
UNKNOWN = "(unknown)"
OTHER_TOPIC = "(other)"
PUNCTUATION = b".,;:!?()\"'"
# Most bytes of calibrated cells that go to every executor; more of them meet the documents in a shuffle.
BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Mix:
    """What the mix should look like.

    ``shares`` states parts of the tokens, such as ``{"source": {"web": 0.6,
    "code": 0.2}}``.  All other values share what is left by the corpus's own
    shares raised to a power: 1 keeps them, 0 makes all values equal.  ``kept``
    is the token budget, as a part of the corpus's tokens.
    """

    source: float = 0.7
    lang: float = 0.8
    topic: float = 0.9
    kept: float = 0.5
    shares: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def __post_init__(self):
        for margin, stated in self.shares.items():
            if margin not in MARGINS:
                raise ValueError(f"there are no shares by {margin}, only by {', '.join(MARGINS)}")
            if min(stated.values(), default=0) < 0 or sum(stated.values()) > 1 + 1e-9:
                raise ValueError(f"the shares by {margin} must not be negative or add up to more than 1")

    def rest(self, margin: str) -> float:
        """The part of the tokens that no stated share takes."""
        left = 1 - sum(self.shares.get(margin, {}).values())
        return left if left > 1e-9 else 0.0

    def stated(self, margin: str) -> Column:
        """The stated share of a row's value, or null."""
        pairs = [F.lit(x) for value, share in self.shares.get(margin, {}).items() for x in (value, float(share))]
        return F.try_element_at(F.create_map(*pairs), F.col(margin)) if pairs else F.lit(None).cast("double")

    def wanted(self) -> Column:
        """Whether no target rules a cell out."""
        kept = F.lit(True)
        for margin in self.shares:
            kept = kept & (F.coalesce(self.stated(margin), F.lit(self.rest(margin))) > 0)
        return kept


def described(docs: DataFrame, carried: list[str], topics: Mapping[str, list[str]] | None = None) -> DataFrame:
    """``document`` (a struct of the carried columns), ``source``, ``lang``, ``topic`` and ``tokens`` (words).

    ``topics`` names topics by some of their words: a text belongs to the one
    whose words it holds most often (ties: the first), or to ``(other)``.
    Without them the topic is the one of 16 fixed directions that a text's
    longer words point to, so texts that share vocabulary share a topic.  Null
    sources and languages are a value of their own.
    """
    names = [*(topics or {}), OTHER_TOPIC]
    topic_of = {word.lower().encode(): i for i, name in reversed(list(enumerate(names[:-1]))) for word in topics[name]}

    def named(found):
        hits = np.bincount([topic_of[w] for w in (w.strip(PUNCTUATION) for w in found) if w in topic_of], minlength=len(names))
        return names[int(np.argmax(hits))] if hits.any() else OTHER_TOPIC

    def pointed(found, directions):
        long_words = [zlib.crc32(w) % WORD_BUCKETS for w in found if len(w) > 4]
        weights = np.sqrt(np.bincount(np.array(long_words, np.int64), minlength=WORD_BUCKETS))
        return f"topic{int(np.argmax(weights @ directions)):02d}"

    def read(batches):
        directions = np.random.default_rng(5).normal(size=(WORD_BUCKETS, TOPICS))
        for batch in batches:
            assigned, tokens = [], []
            for text in batch.column(3):
                found = text.as_py().lower().split()
                assigned.append(named(found) if topics else pointed(found, directions))
                tokens.append(len(found))
            new = [pa.array(assigned, pa.string()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new], ["document", *MARGINS, "tokens"])

    known = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in ("source", "lang")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"), *known,
                       text_or_empty().cast("binary").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    return map_batches(rows, read, f"document {kind}, source string, lang string, topic string, tokens long")


def cells_of(rows: DataFrame) -> DataFrame:
    """The tokens of each combination of source, language and topic, with weight 1."""
    return checkpointed(rows.groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("tokens"))
                        .withColumn("weight", F.lit(1.0)))


def _shares(cells: DataFrame, mix: Mix) -> dict[str, Column]:
    """Each marginal's targets, relative to each other, as aggregates over the cells of a value."""
    found = {}
    for margin in MARGINS:
        own, scale = F.pow(F.sum("tokens"), F.lit(getattr(mix, margin))), 1.0
        if mix.shares.get(margin):
            others = cells.where((F.col("tokens") > 0) & mix.stated(margin).isNull()).groupBy(margin).agg(own.alias("own"))
            scale = mix.rest(margin) / (others.agg(F.sum("own")).first()[0] or 1.0)
        found[margin] = F.coalesce(mix.stated(margin), own * scale)
    return found


def _margin_sums(cells: DataFrame, margin: str, share: Column, cap: float) -> DataFrame:
    """Per value: its target as a relative ``share``, its tokens in cells at the cap (``whole``) and below it (``open``)."""
    capped, weighted = F.col("weight") >= cap, F.col("tokens") * F.col("weight")
    return cells.where("tokens > 0").groupBy(margin).agg(
        share.alias("share"), F.sum(weighted).alias("weighted"),
        F.sum(F.when(capped, F.col("tokens") * cap).otherwise(0.0)).alias("whole"),
        F.sum(F.when(capped, 0.0).otherwise(weighted)).alias("open"))


def _level(sums: DataFrame, budget: float) -> tuple[float, float]:
    """Tokens per unit of share at which the values meet the budget together, and how far the worst value is from it.

    Values without open cells cannot grow; the others use up what they leave.
    """
    growing, reached = F.col("open") > 0, (F.col("whole") + F.col("open")) / F.col("share")
    spent, shares, least, most = sums.agg(
        F.sum(F.when(growing, 0.0).otherwise(F.col("whole"))), F.sum(F.when(growing, F.col("share"))),
        F.min(F.when(growing, reached)), F.max(reached)).first()
    if not shares or budget <= spent:
        return 0.0, 0.0
    level = (budget - spent) / shares
    return level, max(1 - least / level, most / level - 1)


def rake(cells: DataFrame, mix: Mix, budget: float, cap: float = math.inf, tolerance: float = 1e-5,
         rounds: int = 1000) -> DataFrame:
    """The cells with weights under which their tokens add up to ``budget`` and to the target shares of every marginal.

    No cell counts with more than ``cap`` times its tokens.  Values that cannot
    meet their target under the cap are used whole, and the others share what
    they leave.  Marginals that contradict each other end at a compromise, once
    a round no longer brings them closer.  Cells without tokens keep their weight.
    """
    before, shares = math.inf, _shares(cells, mix)
    for _ in range(rounds):
        worst, kept = 0.0, []
        for margin in MARGINS:
            sums = _margin_sums(cells, margin, shares[margin], cap).persist()
            kept.append(sums)
            level, off = _level(sums, budget)
            worst, want = max(worst, off), F.col("share") * level
            ratio = (F.when(F.lit(level == 0), 1.0)
                     .when((F.col("open") > 0) & (want > F.col("whole")), (want - F.col("whole")) / F.col("open"))
                     .when((F.col("open") > 0) | (want < F.col("whole")), want / F.col("weighted")).otherwise(1.0))
            scaled = F.when(F.col("tokens") > 0, F.col("weight") * F.col("ratio")).otherwise(F.col("weight"))
            cells = cells.join(sums.select(margin, ratio.alias("ratio")), margin, "left").select(
                *MARGINS, "tokens", scaled.alias("weight"))
        cells = checkpointed(cells)
        for sums in kept:
            sums.unpersist()
        if worst < tolerance or abs(before - worst) < tolerance * worst:
            break
        before = worst
    return cells


def calibrated(cells: DataFrame, mix: Mix) -> DataFrame:
    """The cells with ``weight``, ``probability`` and ``shortfall``.

    The weights meet all targets.  The probabilities do so as far as the cells'
    tokens reach, and keep ``mix.kept`` of all tokens; ``shortfall`` is the
    largest part of its target that the source, language or topic of a cell
    misses because it has too few tokens.  Cells with a target of 0 get weight
    and probability 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    unwanted = cells.where(~mix.wanted()).select(*MARGINS, *[F.lit(0.0).alias(c) for c in ("weight", "probability", "shortfall")])
    weighed = rake(cells.where(mix.wanted()), mix, total)
    budget = mix.kept * total
    drawn = rake(weighed.withColumn("weight", F.col("weight") * mix.kept), mix, budget, cap=1.0)
    found = drawn.select(*MARGINS, F.least(F.lit(1.0), "weight").alias("probability"))
    missing, targets = [], _shares(drawn, mix)
    for margin in MARGINS:
        sums = _margin_sums(drawn, margin, targets[margin], 1.0)
        shares = sums.agg(F.sum("share")).first()[0] or 1.0
        missed = 1 - (F.col("whole") + F.col("open")) / (F.col("share") * (budget / shares))
        short = F.when(F.col("open") == 0, F.greatest(missed, F.lit(0.0))).otherwise(0.0)
        found = found.join(sums.select(margin, short.alias(f"{margin}_short")), margin, "left")
        missing.append(F.coalesce(f"{margin}_short", F.lit(0.0)))
    return checkpointed(weighed.join(found, list(MARGINS)).select(
        *MARGINS, "weight", "probability", F.greatest(*missing).alias("shortfall")).union(unwanted))


def mixed(rows: DataFrame, mix: Mix = Mix(), seed: int = 1) -> DataFrame:
    """The described rows with their cell's calibration and whether the document is ``selected``.

    Selection depends on the document's id alone: rows that repeat an id and
    lie in one cell stay or go together.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col("document.doc_id"), F.lit(seed)), 11) / float(1 << 53)
    cells = calibrated(cells_of(rows), mix)
    size = cells.agg(F.sum(sum((F.octet_length(c) for c in MARGINS), F.lit(64)))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        cells = F.broadcast(cells)
    return rows.join(cells, list(MARGINS)).withColumn("selected", draw < F.col("probability"))


def target_report(rows: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What became of each target: ``margin``, ``value``, ``target``, ``weighted`` and ``drawn``, as parts of the tokens.

    ``weighted`` is what the weights reach, ``drawn`` what sampling is expected
    to.  A stated value that the corpus lacks reaches 0, and the others take
    its part; targets that contradict each other end at a compromise.
    """
    cells = cells_of(rows)
    found = cells.drop("weight").join(calibrated(cells, mix), list(MARGINS)).where("tokens > 0")
    weighted, drawn = (F.sum(F.col("tokens") * F.col(c)) for c in ("weight", "probability"))
    all_weighted, all_drawn = (x or 1.0 for x in found.agg(weighted, drawn).first())
    targets, reports = _shares(cells, mix), []
    for margin in MARGINS:
        values = found.groupBy(F.col(margin)).agg(targets[margin].alias("share"), (weighted / all_weighted).alias("weighted"),
                                                  (drawn / all_drawn).alias("drawn"))
        stated = [(value, float(share), 0.0, 0.0) for value, share in mix.shares.get(margin, {}).items()]
        if stated:
            absent = cells.sparkSession.createDataFrame(stated, values.schema)
            values = values.union(absent.join(values, margin, "left_anti"))
        shares = values.agg(F.sum("share")).first()[0] or 1.0
        reports.append(values.select(F.lit(margin).alias("margin"), F.col(margin).alias("value"),
                                     (F.col("share") / shares).alias("target"), "weighted", "drawn"))
    return reports[0].union(reports[1]).union(reports[2])


def source_mix(docs: DataFrame, mix: Mix = Mix(), topics: Mapping[str, list[str]] | None = None) -> DataFrame:
    """The decision for every document, without its text."""
    return mixed(checkpointed(described(docs, ["doc_id"], topics)), mix)


def mixed_documents(docs: DataFrame, mix: Mix = Mix(), topics: Mapping[str, list[str]] | None = None) -> DataFrame:
    """The sampled documents, with their own columns."""
    return mixed(described(docs, docs.columns, topics), mix).where("selected").select("document.*")
