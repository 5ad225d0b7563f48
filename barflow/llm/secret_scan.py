"""Secrets in texts: fixed patterns, and random strings told from identifiers by two Markov models.

Everything is a Spark expression.  Each model gives the probability of a
character after the one before it; a string is reported when it is far likelier
under the model of random strings than under that of ordinary identifiers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import sampled_documents, text_or_empty

ASSIGN = (r"(?:(?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}"
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:int,order:int,kind:string,end:int,value:string>"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-"
WIDTH = len(ALPHABET) + 1
SAMPLE_DOCUMENTS = 2_000
# Matches that are joined to one array before it is added to the others.
BLOCK = 256
# Odds, as a natural logarithm, at which a string counts as random: about one in a million identifiers by chance.
MIN_LOG_ODDS = 14.0


def _assigned(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 1)


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with ``value`` as the variable of a lambda, so that no element of another array computes it again."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _walked(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], element: str) -> Column:
    """The arrays of ``element`` that ``step`` gives for each item.

    ``step`` takes the place where the item before ended and the item; it
    returns where this one ends and its array.  The result is a struct of the last
    place, ``at``, and ``found``, the arrays in blocks.  Items are joined block by block,
    so that a text with very many of them is not copied once for each.
    """
    none = F.array().cast(f"array<{element}>")

    def add(state, item):
        at, found = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["found"], found).alias("found"))

    def blocks(every):
        def add_block(state, first):
            return F.aggregate(
                F.slice(every, first, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("found")), add,
                lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{element}>>").alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(every) + 1, F.lit(BLOCK)), start, add_block)

    return _once(items, blocks)


def _places(text: Column, pattern: str, found: Column, kind: str) -> Column:
    """The matches in ``found`` with their places: the text between them, cut by the same pattern, gives the distances."""
    between = F.split(text, pattern, -1)

    def step(at, item):
        start = at + F.length(item["gap"])
        end = start + F.length(item["match"])
        return end, F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                     F.lit(kind).alias("kind"), end.alias("end"), item["match"].alias("value")))

    items = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"))
    return F.when(F.size(found) == 0, F.array().cast(f"array<{SPAN}>")).otherwise(
        F.flatten(_walked(items, step, SPAN)["found"]))


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Whole documents in ``document``, their ``text``, and one array of raw matches per pattern."""
    return (docs.select(F.struct("*").alias("document"), text_or_empty().alias("text"))
            .select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{kind}_found")
                           for kind, p in patterns.items()]))


def _transitions(value: Column) -> Column:
    """Each pair of neighbouring characters as one number; a character outside the alphabet counts as 0."""
    codes = F.transform(F.split(value, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    return _once(codes, lambda every: F.zip_with(
        F.slice(every, 1, F.length(value) - 1), F.slice(every, 2, F.length(value) - 1), lambda a, b: a * WIDTH + b))


def labelled_strings(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value`` and ``random``: random strings, and the ordinary words of about ``sample`` documents.

    The random ones are what the fixed patterns find there and, as few texts
    hold any, one digest for each document, in base 64.
    """
    rows = _matches(sampled_documents(docs, sample), {"assign": ASSIGN, "access": ACCESS, "hex": HEX})
    made = F.base64(F.unhex(F.sha2(F.coalesce(F.col("document.doc_id").cast("string"), F.lit("")), 256)))
    secrets = F.concat(F.transform("assign_found", _assigned), "access_found", "hex_found", F.array(made))
    plain = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " "),
                                 F.lit(r"[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))
    both = F.concat(F.transform(secrets, lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))),
                    F.transform(plain, lambda v: F.struct(v.alias("value"), F.lit(False).alias("random"))))
    return rows.select(F.inline(both)).where(F.length("value") > 1)


def log_odds_table(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier the second is after the first in random strings (log-ratio).

    ``samples`` has ``value`` and ``random``.  Counts are smoothed by one; an
    unseen first character says nothing.  Neither do the signs that part paths
    and formulas as well as base 64, nor a character that repeats, as in rules
    and placeholders.
    """
    pairs = samples.select("random", F.explode(_transitions(F.col("value"))).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: defaultdict(int), False: defaultdict(int)}
    for random, pair, number in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair] = number

    def logs(found):
        firsts = [sum(found.get(a * WIDTH + b, 0) for b in range(WIDTH)) for a in range(WIDTH)]
        return [math.log((found.get(a * WIDTH + b, 0) + 1) / (firsts[a] + WIDTH))
                for a in range(WIDTH) for b in range(WIDTH)]

    silent = {ALPHABET.index(c) + 1 for c in "+/="}
    return [0.0 if a == b or silent & {a, b} else r - o for (a, b), r, o in zip(
        product(range(WIDTH), repeat=2), logs(counts[True]), logs(counts[False]))]


def log_odds(value: Column, table: list[float]) -> Column:
    """The log-likelihood ratio of a string under the two models."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in table)), ",").cast("array<double>")
    return F.aggregate(_transitions(value), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def secret_spans(docs: DataFrame, table: list[float]) -> DataFrame:
    """Each document in ``document``, its ``base`` spans by fixed patterns and the ``added`` ones by the models.

    Spans are structs of start and end (code points, end exclusive), kind and
    value.  Added spans touch no base span.
    """
    found = _matches(docs, {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": IDENTIFIER})

    def kept(kind, pattern, test):
        return F.filter(_places(F.col("text"), pattern, F.col(f"{kind}_found"), kind), lambda s: test(s["value"]))

    base = F.concat(kept("assign", ASSIGN, lambda v: F.length(_assigned(v)) >= 12),
                    kept("access", ACCESS, lambda v: F.length(v) >= 18), kept("hex", HEX, lambda v: F.lit(True)))

    places = _places(F.col("text"), IDENTIFIER, F.col("random_found"), "random")
    none = F.array().cast(f"array<{SPAN}>")
    random = _once(F.transform("random_found", lambda v: log_odds(v, table) >= MIN_LOG_ODDS), lambda likely: F.when(
        F.array_contains(likely, True), F.filter(places, lambda s, i: F.get(likely, i))).otherwise(none))
    placed = found.select("document", "text", base.alias("base"), random.alias("candidates"))
    apart = _once(F.col("base"), lambda taken: F.filter("candidates", lambda c: ~F.exists(
        taken, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))
    return placed.select("document", "text", "base", apart.alias("added"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of KINDS, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, table: list[float], mark: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mark`` and ``n_chars`` brought up to date."""
    def step(at, span):
        gap = F.substr(F.col("text"), at + 1, F.greatest(span["start"] - at, F.lit(0)))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(gap, F.lit(mark))).otherwise(
            F.array().cast("array<string>"))

    walked = F.transform(F.array(_walked(F.array_sort(F.concat("base", "added")), step, "string")), lambda s: F.concat(
        F.array_join(F.flatten(s["found"]), ""), F.substr(F.col("text"), s["at"] + 1, F.length("text"))))
    clean = F.get(walked, F.lit(0))
    cleaned = secret_spans(docs, table).select(
        "document", F.when(F.size("base") + F.size("added") > 0, clean).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return cleaned.select(*[F.coalesce(new[c], F.col("document")[c]).alias(c) if c in new else F.col("document")[c].alias(c)
                            for c in docs.columns])
