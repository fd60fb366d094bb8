"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words
that an example holds.  The weight of a word also grows with how much the share
of toxic texts among its examples differs from the overall share, so texts are
near when they share telling words, while common words and rare neutral ones
count little; no word is left out.  The nearest examples come from an inverted
index with the greatest weight of each frequent word per block of examples:
blocks that cannot hold a nearest example are skipped, and results are exact.

The nearest examples vote with their similarity as weight.  A quarter of the
examples, scored by the other three, shows how often texts with such votes are
toxic; the score is that probability, and comes with the nearest examples as
evidence.

A text without words (a null or empty text too) gets the share of toxic labels
among the examples without words.  Examples with the same vector are kept as one
entry with its label counts, so copies cost nothing and ties are whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.files import open_store
from wardstat.llm.labelled import in_sample
from wardstat.session import checkpoint_root, scratch_dir

LETTERS = re.compile(r"[^\W\d_]+")
PLAIN = {c: chr(c).lower() if chr(c).isalpha() else " " for c in range(128)}
TEXTS_AT_ONCE = 500

Vector = tuple[np.ndarray, np.ndarray]  # term numbers in rising order, and their weights


def words(text: str | None) -> Counter:
    """How often each word occurs in the text."""
    text = text or ""
    # the same words, but faster where all characters are ASCII
    return Counter(text.translate(PLAIN).split() if text.isascii() else LETTERS.findall(text.lower()))


def hash_of(found: Collection[str]) -> np.ndarray:
    """A 64-bit hash of each word; millions of words take far less memory so than as text."""
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def word_weights(held: np.ndarray, toxic: np.ndarray, n_examples: int, base_rate: float) -> np.ndarray:
    """The weight of each word, from how many examples and how many toxic ones hold it."""
    idf = np.log((1 + n_examples) / (1 + held)) + 1
    if not 0 < base_rate < 1:
        return idf
    share = (toxic + 2 * base_rate) / (held + 2)  # two more examples at the overall share steady rare words
    divergence = share * np.log(share / base_rate)
    clean = share < 1
    divergence[clean] += (1 - share[clean]) * np.log((1 - share[clean]) / (1 - base_rate))
    return idf * (0.05 + divergence)


class BlockMaxIndex:
    """Finds the nearest examples of unit vectors, by exact cosines.

    Examples lie in blocks, those with the same heaviest frequent word together.
    A word that a tenth of the examples or fewer hold has a list of them.  The
    weights of more frequent words are kept block by block, with the greatest
    one in each block; they are read only in blocks whose bound, from the lists
    and these greatest weights, reaches the least similarity that is wanted.
    """

    BLOCK = 64
    AT_ONCE = 16  # blocks read together
    BATCH = 32
    PART = 1000

    def __init__(self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_terms: int):
        """``terms`` and ``weights`` hold the vectors one after the other."""
        self.size = len(lengths)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # a few vectors at a time, so that building takes hardly more memory than the index itself
        parts = [(slice(first, first + self.PART), slice(starts[first], ends[first:first + self.PART][-1]))
                 for first in range(0, self.size, self.PART)]
        held = np.zeros(n_terms, np.int64)
        for _, entries in parts:
            held += np.bincount(terms[entries], minlength=n_terms)
        frequent = np.flatnonzero(held > self.size / 10)
        self.place = np.full(n_terms, -1, np.int32)
        self.place[frequent] = np.arange(len(frequent))
        #: which vector lies at each position
        self.order = np.argsort([self.lead((terms[start:end], weights[start:end]))
                                 for start, end in zip(starts, ends)], kind="stable")
        position = np.empty(self.size, np.int32)
        position[self.order] = np.arange(self.size)
        blocks = -(-self.size // self.BLOCK)
        self.blocks = np.zeros((blocks * self.BLOCK, len(frequent)), np.float32)
        held[frequent] = 0
        self.starts = np.concatenate([[0], np.cumsum(held)])
        # position and weight lie side by side, so that a list is read in one piece
        self.lists = np.empty(self.starts[-1], np.int64)
        self.rows, self.weights = self.lists.view(np.int32)[::2], self.lists.view(np.float32)[1::2]
        free = self.starts[:-1].copy()  # the next free entry of each word's list
        for vectors, entries in parts:
            of, weight, row = terms[entries], weights[entries], np.repeat(position[vectors], lengths[vectors])
            in_blocks = self.place[of] >= 0
            self.blocks[row[in_blocks], self.place[of[in_blocks]]] = weight[in_blocks]
            by_term = np.flatnonzero(~in_blocks)
            by_term = by_term[np.argsort(of[by_term], kind="stable")]
            found, first, counts = np.unique(of[by_term], return_index=True, return_counts=True)
            at = np.arange(len(by_term)) + np.repeat(free[found] - first, counts)
            self.rows[at], self.weights[at] = row[by_term], weight[by_term]
            free[found] += counts
        self.blocks = self.blocks.reshape(blocks, self.BLOCK, len(frequent))
        self.greatest = self.blocks.max(1)

    def lead(self, vector: Vector) -> int:
        """The place of the heaviest frequent word, or -1."""
        terms, weights = vector
        place = self.place[terms]
        return int(place[np.where(place >= 0, weights, 0).argmax()]) if len(terms) else -1

    def cosines(self, vectors: list[Vector], wanted: int) -> np.ndarray:
        """One row per vector, for ``BATCH`` vectors at most: the cosine with the example at each
        position, or 0 for examples of skipped blocks, which are not among the ``wanted`` nearest."""
        wanted = min(wanted, self.size)
        # always the same shape, so that sums do not depend on how many vectors come together
        frequent = np.zeros((self.BATCH, self.blocks.shape[2]), np.float32)
        found = np.zeros((self.BATCH, *self.blocks.shape[:2]))
        for row, (terms, weights) in enumerate(vectors):
            place = self.place[terms]
            listed = place < 0
            frequent[row, place[~listed]] = weights[~listed]
            terms, weights = terms[listed], weights[listed]
            if len(terms):
                starts, ends = self.starts[terms], self.starts[terms + 1]
                lists = np.concatenate([self.lists[start:end] for start, end in zip(starts.tolist(), ends.tolist())])
                products = np.repeat(weights, ends - starts)
                products *= lists.view(np.float32)[1::2]
                found[row] = np.bincount(lists.view(np.int32)[::2], products, found[row].size).reshape(found[row].shape)
        bound = found.max(2) + frequent @ self.greatest.T
        least = np.zeros(self.BATCH)
        first = min(bound.shape[1], -(-wanted // self.BLOCK) + 2)
        for row in range(len(vectors)):
            best = np.argpartition(-bound[row], first - 1)[:first]
            least[row] = np.partition((found[row, best] + self.blocks[best] @ frequent[row]).ravel(), -wanted)[-wanted]
        read = bound >= least[:, None] - 1e-5
        read[len(vectors):] = False
        for start in range(0, len(self.blocks), self.AT_ONCE):
            part = slice(start, start + self.AT_ONCE)
            if read[:, part].any():
                blocks = self.blocks[part].reshape(-1, len(frequent[0]))
                found[:, part] += (blocks @ frequent.T).T.reshape(self.BATCH, -1, self.BLOCK)
        found[~read] = 0
        return found.reshape(self.BATCH, -1)[:len(vectors), :self.size]


@dataclass
class ToxicityModel:
    """What the labelled examples teach.  The examples are stored in ``folder``, one row per distinct vector, by id;
    tasks read them there and build the index, so they never pass through the driver."""

    vocabulary: np.ndarray  # the hashes of all words that examples hold, in rising order; a word's place is its number
    weights: np.ndarray
    base_rate: float
    plain_rate: float
    folder: str | None = None
    neighbours: int = 15
    slope: float = 1.0
    shift: float = 0.0

    @cached_property
    def index(self) -> BlockMaxIndex | None:
        if self.folder is None:
            return None
        store, path = open_store(self.folder)
        files = sorted(f.path for f in store.get_file_info(FileSelector(path)) if f.path.endswith(".parquet"))

        def read(*columns: str) -> Iterator[pa.RecordBatch]:
            for file in files:
                with store.open_input_file(file) as source:
                    yield from pq.ParquetFile(source, buffer_size=1 << 20, pre_buffer=False) \
                        .iter_batches(BlockMaxIndex.PART, columns=columns, use_threads=False)

        rows = pa.Table.from_batches(read("id", "n", "t", "size"))
        rows = rows.filter(pc.field("size") > 0)
        if not rows.num_rows:
            return None
        lengths, end = rows["size"].to_numpy(), 0
        terms, weights = np.empty(lengths.sum(), np.int32), np.empty(lengths.sum(), np.float32)
        for batch in read("terms", "weights"):  # the vectors are never held twice
            for vector in zip(batch["terms"], batch["weights"]):
                start, end = end, end + len(vector[0].as_buffer()) // 4
                terms[start:end] = np.frombuffer(vector[0].as_buffer(), np.int32)
                weights[start:end] = np.frombuffer(vector[1].as_buffer(), np.float32)
        pa.default_memory_pool().release_unused()
        index = BlockMaxIndex(terms, weights, lengths, len(self.weights))
        self.counts, self.toxic = rows["n"].to_numpy()[index.order], rows["t"].to_numpy()[index.order]
        self.documents = rows["id"].take(index.order).to_pylist()
        return index

    def vector(self, found: Counter) -> Vector:
        """The unit vector of counted words, without those that no example holds."""
        hashes = hash_of(found)
        order = np.argsort(hashes)  # hashes in rising order are looked up faster
        hashes = hashes[order]
        terms = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1).astype(np.int32)
        known = self.vocabulary[terms] == hashes
        terms, order = terms[known], order[known]
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found))[order])) * self.weights[terms]
        return terms, (weights / max(np.sqrt(weights @ weights), 1e-300)).astype(np.float32)

    def nearest(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the nearest entries whose counts add up to ``neighbours`` or more, with all
        ties, nearest first, and their cosines; entries that share no word are not near."""
        k = min(self.neighbours, len(cosines))
        # as many groups of entries have a greatest cosine of this or more, so the nearest have too
        groups = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BlockMaxIndex.BLOCK))
        least = np.partition(groups, -k)[-k] if k <= len(groups) else 0
        near = np.flatnonzero((cosines >= least - 1e-5) & (cosines > 0))
        if len(near) > k:
            near = near[cosines[near] >= np.partition(cosines[near], -k)[-k] - 1e-5]
        values = np.round(cosines[near], 6)
        order = np.lexsort((self.index.order[near], -values))
        near, values = near[order], values[order]
        held = np.cumsum(self.counts[near])
        if len(held) and held[-1] >= self.neighbours:
            inside = values >= values[np.searchsorted(held, self.neighbours)]
            near, values = near[inside], values[inside]
        return near, values

    def calibrated(self, vote: float) -> float:
        """The probability that a text with this share of votes is toxic."""
        return float(1 / (1 + np.exp(-self.slope * log_odds(vote) - self.shift)))

    def score(self, texts: list[str | None]) -> list[tuple[float, list]]:
        """The score of each text and the ids of up to three of its nearest examples."""
        out: list[tuple[float, list]] = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            vectors = {}
            for i, text in enumerate(texts[start:start + TEXTS_AT_ONCE], start):
                found = words(text)
                out.append((self.base_rate if found else self.plain_rate, []))
                if found and self.index:
                    vectors[i] = self.vector(found)
            asked = sorted(vectors, key=lambda i: self.index.lead(vectors[i]))  # like texts read the same blocks
            for first in range(0, len(asked), BlockMaxIndex.BATCH):
                batch = asked[first:first + BlockMaxIndex.BATCH]
                for i, cosines in zip(batch, self.index.cosines([vectors[i] for i in batch], self.neighbours)):
                    near, values = self.nearest(cosines)
                    vote = (values @ self.toxic[near] + self.base_rate) / (values @ self.counts[near] + 1)
                    out[i] = self.calibrated(vote), [self.documents[e] for e in near[:3]]
        return out


def log_odds(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds that make votes probabilities, by logistic regression.

    A weak pull towards slope 1 and shift 0 leaves the votes as they are where there are hardly any examples.
    """
    inputs = np.stack([log_odds(votes), np.ones(len(votes))], axis=1)
    plain = np.array([1.0, 0.0])

    def loss(c: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic > 0, -1, 1) * (inputs @ c)).sum() + ((c - plain) ** 2).sum() / 2

    fitted = plain
    for _ in range(50):
        share = 1 / (1 + np.exp(-inputs @ fitted))
        gradient = inputs.T @ (share - toxic) + fitted - plain
        step = np.linalg.solve((inputs * (share * (1 - share))[:, None]).T @ inputs + np.eye(2), gradient)
        while loss(fitted - step) > loss(fitted) and np.abs(step).max() > 1e-9:
            step = step / 2
        fitted = fitted - step
    return float(fitted[0]), float(fitted[1])


def count_words(batches):
    """How many examples, and how many toxic ones, hold each word: partial counts of a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            held, toxic = Counter(), Counter()
            for text, label in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                found = words(text).keys()
                held.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_of(held).view(np.int64)), pa.array(held.values(), pa.int64()),
                 pa.array([toxic[w] for w in held], pa.int64())], names=["word", "n", "t"])


def learn(examples: DataFrame) -> ToxicityModel:
    """Weigh the words of the examples (``id``, ``toxic``, ``text``) and store their vectors."""
    spark = examples.sparkSession
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return ToxicityModel(np.empty(0, np.uint64), np.zeros(0), 0.0, 0.0)
    per_word = examples.select("toxic", "text").mapInArrow(count_words, "word long, n long, t long").groupBy("word") \
        .agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toArrow()
    hashes = per_word["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    weights = word_weights(per_word["n"].to_numpy(), per_word["t"].to_numpy(), total, toxic / total)
    model = ToxicityModel(hashes[order], weights[order], toxic / total, toxic / total)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("terms binary, weights binary")
    def vectorise(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in shared.value.vector(words(t))] for t in texts],
                            columns=["terms", "weights"])

    folder = scratch_dir(spark, "toxicity-examples")
    examples.select("id", "toxic", vectorise("text").alias("vector")).groupBy("vector") \
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("t"), F.min("id").alias("id")) \
        .select("id", "n", "t", "vector.*", (F.length("vector.terms") / 4).cast("long").alias("size")) \
        .orderBy("id", "terms").write.parquet(folder)
    shared.unpersist()
    plain = spark.read.parquet(folder).where(F.length("terms") == 0).first()
    return replace(model, folder=folder, plain_rate=plain.t / plain.n if plain else model.base_rate)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from about ``max_examples`` labelled documents.

    Labels without a document, and documents without a label, teach nothing; a
    document labelled more than once counts as toxic if any label says so.
    """
    checkpoint_root(documents.sparkSession)
    judged = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()) \
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("toxic"))
    chosen = judged.where(in_sample("id", max_examples, judged.count()))

    # the sample is bounded by max_examples, so it can go to every task
    examples = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(chosen), "id").select("id", "toxic", "text").checkpoint()
    aside = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    judged_by_others = score_toxicity(examples.where(aside), learn(examples.where(~aside))) \
        .where(F.size("evidence") > 0).select("score", "toxic").toArrow()
    slope, shift = calibrate(judged_by_others["score"].to_numpy(), judged_by_others["toxic"].to_numpy())
    return replace(learn(examples), slope=slope, shift=shift)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """All columns of the documents plus ``score`` (0 to 1) and ``evidence``, the
    ids of the nearest examples, replacing columns of those names."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    @F.pandas_udf("score double, evidence array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        distinct = list(dict.fromkeys(texts))
        scored = {text: (value, [str(d) for d in near])
                  for text, (value, near) in zip(distinct, shared.value.score(distinct))}
        return pd.DataFrame([scored[text] for text in texts], columns=["score", "evidence"])

    marked = documents.withColumn("_toxicity", score.asNondeterministic()(F.col(text_column)))
    return marked.withColumns({"score": F.col("_toxicity.score"), "evidence": F.col("_toxicity.evidence")}) \
        .drop("_toxicity")
