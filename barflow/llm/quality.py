"""Quality rules: a table of thresholds compiled into one projection of text measures.

Every measure is a built-in Spark expression, so documents are judged inside
the scan's stage without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import BLANK, text_or_empty, words

WINDOW = 8

# Frequent function words of the languages that the stop-word rule judges.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "are", "this", "be"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "nicht", "ein"),
    "fr": ("le", "la", "les", "et", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"),
    "es": ("el", "los", "las", "y", "de", "del", "se", "por", "con", "una", "su", "para", "no", "al"),
}


@dataclass(frozen=True)
class Threshold:
    """A document passes while ``at_least <= numerator / denominator <= at_most``.

    An absent denominator is 1; a denominator of 0 passes.
    """

    name: str
    numerator: str
    denominator: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self) -> Column:
        below = F.col(self.denominator) if self.denominator else F.lit(1)
        value = F.col(self.numerator) / F.when(below != 0, below)
        tests = [value < self.at_least] if self.at_least is not None else []
        tests += [value > self.at_most] if self.at_most is not None else []
        return F.coalesce(reduce(Column.__or__, tests, F.lit(False)), F.lit(False))


BASE_RULES = (
    Threshold("too_short", "n_words", at_least=20),
    Threshold("repetitive", "n_repeat_words", "n_words", at_most=0.3),
)
DEFAULT_RULES = (
    Threshold("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.3),
    Threshold("stop_words", "n_stop_words", "n_judged_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)


def _bound(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once: lambda variables are not re-evaluated at each use."""
    return F.transform(F.array(value), function)[0]


def _window_hashes(tokens: Column) -> Column:
    """A hash of each window of eight words: words are hashed, then pairs, fours and eights of neighbours."""
    def joined(hashes: Column, step: int) -> Column:
        return _bound(hashes, lambda h: F.zip_with(
            h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = joined(hashes, step)
    return F.slice(hashes, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more.

    Windows are compared by their 64-bit hashes.  Only texts in which a hash
    repeats sort them, to find the places of the repeated ones.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = _bound(placed, lambda w: F.filter(w, lambda x, k: F.coalesce(
            x["hash"] == F.get(w, k - 1)["hash"], F.lit(False)) | F.coalesce(
            x["hash"] == F.get(w, k + 1)["hash"], F.lit(False))))
        spread = F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + (WINDOW - 1))))
        return F.size(F.array_distinct(spread))

    return _bound(_window_hashes(tokens), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measured(docs: DataFrame, stop_words: dict[str, tuple[str, ...]] = STOP_WORDS) -> DataFrame:
    """Each document, whole in the struct ``document``, beside its text measures (long).

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier one, ``n_repeat_words`` words inside repeated
    windows of eight words.  Null and empty texts measure 0 throughout.
    ``n_judged_words`` is ``n_words`` if the document's ``lang`` has a list of
    stop words, else 0, so that the rule on them passes other and unknown languages.
    """
    known = F.col("lang").isin(*stop_words) if "lang" in docs.columns else F.lit(False)
    listed = sorted({word for words_of in stop_words.values() for word in words_of})
    split = (docs.select(F.struct("*").alias("document"), text_or_empty().alias("text"),
                         F.coalesce(known, F.lit(False)).alias("known"))
             .select("document", "text", "known", words(F.col("text")).alias("words"),
                     F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANK[1:]}")).alias("lines")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(*listed))),
        "n_judged_words": F.when(F.col("known"), F.size("words")).otherwise(0),
    }
    return split.select("document", *[c.cast("long").alias(name) for name, c in counts.items()])


def judged(docs: DataFrame, rules: tuple[Threshold, ...] = DEFAULT_RULES,
           base: tuple[Threshold, ...] = BASE_RULES) -> DataFrame:
    """The measured documents with ``base_failed``, ``kept`` and the names of the ``broken`` rules."""
    def any_of(thresholds):
        return reduce(Column.__or__, [t.broken() for t in thresholds], F.lit(False))

    names = F.array_compact(F.array(*[F.when(t.broken(), t.name) for t in (*base, *rules)]))
    return measured(docs).select("*", any_of(base).alias("base_failed"),
                                 (~any_of((*base, *rules))).alias("kept"), names.alias("broken"))


def passing(docs: DataFrame, rules: tuple[Threshold, ...] = DEFAULT_RULES) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    return judged(docs, rules).where("kept").select("document.*")
