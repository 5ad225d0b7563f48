"""Masked pseudo-likelihood: how well each word of a text follows from its neighbours on both sides.

A small network sees the two words before and the two after a masked position
and predicts the word there in two steps: its class, and its slot within the
class.  The commonest words are classes of their own; words that share a slot
split its probability by their exact counts.  Words outside the vocabulary form
one class and are spelled out letter by letter.  A document's score is the sum of the
log-probabilities of all its words.

Words are counted exactly over the whole corpus.  The vocabulary grows with the
square root of the corpus, so that every task can hold it, and the classes with its
fourth root.  The network learns from every document: each pass masks every
word once, each task trains a copy on its own documents, and Spark averages the
copies by the words they saw.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches, text_bytes

# Vocabulary words per square root, and classes per fourth root, of the corpus's number of words.
WORDS_PER_ROOT = 4
CLASSES_PER_ROOT = 1.5
HIDDEN = 32
REACH = 2
BATCH = 4096
RATE = 0.1
OFFSETS = tuple(o for o in range(-REACH, REACH + 1) if o)
# Different words that a task counts before it passes them on.
WORDS_HELD = 500_000
EDGE, RARE = 0, 1
# Log-share of a slot that no word of a class has.
ABSENT = -30.0


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n``, how often it occurs in the whole corpus."""
    def counted(batches):
        def passed_on():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text_words(text.as_py()))
                if len(counts) >= WORDS_HELD:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return map_batches(docs.select(text_bytes()), counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_pairs(words: list[bytes]) -> np.ndarray:
    """Each byte of the words with the one before it, as one number; a line feed, which no word holds, stands for their edges."""
    letters = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    return letters[:-1] * 256 + letters[1:]


def spelling_table(rare: DataFrame) -> np.ndarray:
    """Log-probability of each byte after the one before it, in the words of ``rare`` as often as they occur."""
    def counted(batches):
        counts = np.zeros(65536)
        for batch in batches:
            words, numbers = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            if words:
                # The edge between two words counts with the word before it.
                times = np.repeat(numbers, [len(w) + 1 for w in words])
                counts += np.bincount(_letter_pairs(words), times, 65536)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    counts = np.full(65536, 0.01)
    for pair, n in map_batches(rare.select("word", "n"), counted, "pair long, n double").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] += n
    table = counts.reshape(256, 256)
    return np.log(table / table.sum(1, keepdims=True)).ravel()


class Vocabulary:
    """Numbers of the words, and for each number its class, its slot there and the log-share it has of the slot.

    ``numbers`` are the counts of the words in falling order and ``rare`` that of all
    other words together.  The last number stands for any other word.
    """

    def __init__(self, words: list[bytes], numbers: list[int], rare: int, spelling: np.ndarray):
        total = sum(numbers) + rare
        self.size = max(16, int(CLASSES_PER_ROOT * total ** 0.25))
        self.spelling = spelling
        self.number = {word: i for i, word in enumerate(words)}
        own = self.size // 2 - 2
        self.classes = np.array([2 + i if i < own else 2 + own + zlib.crc32(w[-2:]) % (self.size - 2 - own)
                                 for i, w in enumerate(words)] + [RARE], np.int64)
        self.slots = np.array([0 if i < own else zlib.crc32(w) % self.size for i, w in enumerate(words)] + [0], np.int64)
        counts = np.array([*numbers, rare + 1], float)
        cells = np.bincount(self.classes * self.size + self.slots, counts, self.size ** 2).reshape(self.size, self.size)
        totals = cells.sum(1)
        self.log_share = np.log(counts / cells[self.classes, self.slots])
        self.log_slot = np.where(cells > 0, np.log(np.maximum(cells, 1) / np.maximum(totals, 1)[:, None]), ABSENT).astype(np.float32)
        self.log_prior = np.log(np.maximum(totals, 0.01) / totals.sum()).astype(np.float32)
        self.divided = np.count_nonzero(cells, 1) > 1

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))

    def spelled(self, words: list[bytes], numbers: np.ndarray) -> float:
        """The log-probability of the spelling of all words outside the vocabulary."""
        rare = [words[i] for i in np.flatnonzero(numbers == len(self.number))]
        return float(self.spelling[_letter_pairs(rare)].sum()) if rare else 0.0


def learnt_vocabulary(docs: DataFrame) -> Vocabulary:
    """The commonest words of the corpus, ties in order of their bytes, and the spelling of the others."""
    counts = checkpointed(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    chosen = counts.orderBy(F.desc("n"), "word").limit(max(1, int(WORDS_PER_ROOT * total ** 0.5))).collect()
    words, numbers = [bytes(r["word"]) for r in chosen], [r["n"] for r in chosen]
    least = F.struct(F.lit(-numbers[-1]).alias("n"), F.lit(words[-1]).alias("word")) if chosen else F.lit(None)
    rare = counts.where(F.struct((-F.col("n")).alias("n"), "word") > least) if chosen else counts
    return Vocabulary(words, numbers, total - sum(numbers), spelling_table(rare))


class WindowNetwork:
    """Embeddings of the neighbours' classes by position, one hidden layer, and softmaxes over classes and over slots."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        size = vocabulary.size
        shapes = [(len(OFFSETS), size, HIDDEN), (HIDDEN,), (HIDDEN, size), (size,), (HIDDEN, size)]
        sizes = [int(np.prod(s)) for s in shapes]
        fresh = weights is None
        if fresh:
            weights = np.random.default_rng(11).normal(0, 0.1, sum(sizes))
        self.vocabulary = vocabulary
        self.weights = weights.astype(np.float32)
        self.squares = np.full_like(self.weights, 1e-8)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.bias, self.outputs, self.prior, self.slots = (p.reshape(s) for p, s in zip(parts, shapes))
        if fresh:
            self.prior[:] = vocabulary.log_prior

    def hidden(self, neighbours: np.ndarray) -> np.ndarray:
        """The hidden layer's values; ``neighbours`` has one row of classes per offset."""
        total = self.bias + self.inputs[0][neighbours[0]]
        for table, classes in zip(self.inputs[1:], neighbours[1:]):
            total += table[classes]
        return np.tanh(total, out=total)

    def _chances(self, hidden: np.ndarray, outputs: np.ndarray, start: np.ndarray) -> np.ndarray:
        # The hidden values lie within -1 and 1 and the weights stay small, so the exponentials cannot overflow.
        scores = hidden @ outputs
        scores += start
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
        return scores

    def chances(self, hidden: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chances of every class; the rows whose class has several slots; and for these the chances of every slot."""
        divided = np.flatnonzero(self.vocabulary.divided[classes])
        return (self._chances(hidden, self.outputs, self.prior), divided,
                self._chances(hidden[divided], self.slots, self.vocabulary.log_slot[classes[divided]]))

    def log_probability(self, neighbours: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The log-probability of the word (by number) at each position, without the spelling of rare ones."""
        known = self.vocabulary
        classes, slots = known.classes[targets], known.slots[targets]
        by_class, divided, by_slot = self.chances(self.hidden(neighbours), classes)
        found = np.log(by_class[np.arange(len(targets)), classes]) + known.log_share[targets]
        found[divided] += np.log(by_slot[np.arange(len(divided)), slots[divided]])
        return found

    def learn(self, neighbours: np.ndarray, targets: np.ndarray) -> None:
        """One step on the log-likelihood of the masked words, with a rate of its own for each weight."""
        known = self.vocabulary
        classes, slots = known.classes[targets], known.slots[targets]
        hidden = self.hidden(neighbours)
        error, divided, slot_error = self.chances(hidden, classes)
        error[np.arange(len(targets)), classes] -= 1
        slot_error[np.arange(len(divided)), slots[divided]] -= 1
        back = error @ self.outputs.T
        back[divided] += slot_error @ self.slots.T
        back *= 1 - hidden ** 2
        inputs = [_summed_by_class(c, back, known.size) for c in neighbours]
        slope = np.concatenate([np.stack(inputs).ravel(), back.sum(0), (error.T @ hidden).T.ravel(),
                                np.ones(len(error), np.float32) @ error,
                                (slot_error.T @ hidden[divided]).T.ravel()]) / np.float32(len(targets))
        self.squares += slope ** 2
        self.weights -= RATE * slope / np.sqrt(self.squares)


def _summed_by_class(classes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each class."""
    # Numbers of 16 bits are sorted by their digits, in linear time.
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    ordered = classes[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    total = np.zeros((size, rows.shape[1]), np.float32)
    total[ordered[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return total


def _windows(classes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The classes around each position, one row per offset; 0 beyond the text's edges."""
    padded = np.concatenate([np.zeros(REACH, classes.dtype), classes, np.zeros(REACH, classes.dtype)])
    return np.stack([padded[positions + REACH + o] for o in OFFSETS])


def _joined(windows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([w for w, _ in windows], 1), np.concatenate([t for _, t in windows])


def numbered_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, the ``numbers`` of all words as 32-bit integers, and the log-probability of the ``spelling`` of rare ones.

    Written once, as training and scoring both read it.
    """
    def numbered(batches):
        for batch in batches:
            texts = [text_words(text.as_py()) for text in batch.column(1)]
            numbers = [vocabulary.numbers(words) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n.astype(np.int32).tobytes() for n in numbers], pa.binary()),
                 pa.array([vocabulary.spelled(w, n) for w, n in zip(texts, numbers)], pa.float64())],
                ["doc_id", "numbers", "spelling"])

    return checkpointed(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes()), numbered,
                                    "doc_id long, numbers binary, spelling double"))


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(numbers.as_py(), np.int32) for numbers in column]


def trained_network(texts: DataFrame, vocabulary: Vocabulary, passes: int = 1) -> WindowNetwork:
    """A network trained on every word of every numbered text, each masked once in a pass."""
    network = WindowNetwork(vocabulary)
    for _ in range(passes):
        start = network.weights

        def trained(batches):
            own, waiting, ready, seen = WindowNetwork(vocabulary, start.copy()), [], 0, 0
            for batch in batches:
                for numbers in _numbers(batch.column(0)):
                    classes = vocabulary.classes[numbers]
                    for i in range(0, len(numbers), BATCH):
                        masked = np.arange(i, min(i + BATCH, len(numbers)))
                        waiting.append((_windows(classes, masked), numbers[masked]))
                        ready += len(masked)
                        if ready >= BATCH:
                            own.learn(*_joined(waiting))
                            waiting, ready, seen = [], 0, seen + ready
            if ready:
                own.learn(*_joined(waiting))
                seen += ready
            if seen:
                places = np.arange(len(own.weights))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(own.weights.astype(np.float64) * seen), pa.array(np.full(len(places), seen))],
                    ["place", "weight", "seen"])

        found = (map_batches(texts.select("numbers"), trained, "place long, weight double, seen long")
                 .groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas())
        if len(found):
            weights = np.zeros(len(start), np.float32)
            weights[found["place"].to_numpy(np.int64)] = found["weight"]
            network = WindowNetwork(vocabulary, weights)
    return network


def log_likelihoods(network: WindowNetwork, texts: list[np.ndarray]) -> np.ndarray:
    """For each text of word numbers, the sum of their log-probabilities, each given those around it.

    Short texts share a batch, and long ones take several.
    """
    known, totals, waiting, ready = network.vocabulary, np.zeros(len(texts)), [], 0

    def settle():
        places = np.repeat([t for t, _ in waiting], [len(numbers) for _, (_, numbers) in waiting])
        found = network.log_probability(*_joined([window for _, window in waiting]))
        return np.bincount(places, found, len(texts))

    for t, numbers in enumerate(texts):
        classes = known.classes[numbers]
        for i in range(0, len(numbers), BATCH):
            at = np.arange(i, min(i + BATCH, len(numbers)))
            waiting.append((t, (_windows(classes, at), numbers[at])))
            ready += len(at)
            if ready >= BATCH:
                totals += settle()
                waiting, ready = [], 0
    return totals + settle() if waiting else totals


def scored(texts: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed over all words) and its mean per word.

    A text without words has likelihood 0 and no mean (null).
    """
    def summed(batches):
        for batch in batches:
            numbers = _numbers(batch.column(1))
            totals = log_likelihoods(network, numbers) + batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, numbers), pa.int64()), pa.array(totals, pa.float64())],
                ["doc_id", "n_words", "log_likelihood"])

    sums = map_batches(texts.select("doc_id", "numbers", "spelling"), summed, "doc_id long, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return sums.withColumn("mean_log_likelihood", mean)


def pseudo_likelihoods(docs: DataFrame) -> DataFrame:
    """Count, train and score over the same documents."""
    vocabulary = learnt_vocabulary(docs)
    texts = numbered_texts(docs, vocabulary)
    return scored(texts, trained_network(texts, vocabulary))
