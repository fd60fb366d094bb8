"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of plus and minus ones.  A run of three
letters is bound into one vector, the product of its letters' vectors rotated
by their position, and a text is the bundle (sum) of the vectors of its runs.
A language's prototype is the bundle of normalised training texts.  A text gets
the language whose prototype has the largest cosine with it.

Letters are compared without case; anything between letters counts as one
space.  A text that is null or has no letter has no profile: it is ``und``
with score 0.  Very long texts are encoded piece by piece, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.labelled import in_sample

UNKNOWN = "und"
SPACE = 32


class ProfileEncoder:
    """Turns texts into profile vectors.  Letter vectors depend on the seed and
    the letter only, so every task builds the same ones."""

    def __init__(self, dimensions: int = 512, seed: int = 7, block_chars: int = 500_000):
        self.dimensions, self.seed, self.block_chars = dimensions, seed, block_chars
        self._rows: dict[int, int] = {}
        self._letters = np.empty((3, 0, dimensions), np.float32)
        self._fold = np.zeros(0x110000, np.int32)  # code point to itself if a letter, SPACE if not, 0 if new

    def _codes(self, text: str) -> np.ndarray:
        """The three-letter runs of a text, each packed into one integer."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        folded = self._fold[points]
        if not folded.all():
            for p in set(points[folded == 0].tolist()):
                self._fold[p] = p if chr(p).isalpha() else SPACE
            folded = self._fold[points]
        keep = folded != SPACE
        keep[1:] |= folded[:-1] != SPACE  # the first of several spaces stays
        folded = folded[keep].astype(np.int64)
        if len(folded) and folded[0] != SPACE:
            folded = np.concatenate(([SPACE], folded))
        return folded[:-2] << 42 | folded[1:-1] << 21 | folded[2:] if len(folded) > 2 else folded[:0]

    def _vectors(self, codes: np.ndarray) -> np.ndarray:
        letters = np.stack((codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF))
        known = np.unique(letters)
        if new := [p for p in known.tolist() if p not in self._rows]:
            fresh = np.stack([np.random.default_rng((self.seed, p)).choice(np.float32([-1, 1]), self.dimensions)
                              for p in new])
            self._rows.update({p: len(self._rows) + i for i, p in enumerate(new)})
            self._letters = np.concatenate(
                (self._letters, np.stack([np.roll(fresh, 2 - place, axis=1) for place in range(3)])), axis=1)
        rows = np.array([self._rows[p] for p in known.tolist()])[np.searchsorted(known, letters)]
        first, second, third = self._letters
        return first[rows[0]] * second[rows[1]] * third[rows[2]]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """One profile per text; all zeros for a text without letters."""
        out = np.zeros((len(texts), self.dimensions), np.float32)
        block: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            for start in range(0, len(text or ""), self.block_chars):
                codes = self._codes(text[max(0, start - 2):start + self.block_chars])
                block.append((i, codes))
                size += len(codes)
                if size >= self.block_chars or len(block) >= 256:
                    self._bundle(block, out)
                    block, size = [], 0
        if block:
            self._bundle(block, out)
        return out

    def _bundle(self, block: list[tuple[int, np.ndarray]], out: np.ndarray) -> None:
        codes = np.concatenate([c for _, c in block])
        if not len(codes):
            return
        distinct = np.unique(codes)
        place = np.repeat(np.arange(len(block)) * len(distinct), [len(c) for _, c in block])
        place += np.searchsorted(distinct, codes)
        counts = np.bincount(place, minlength=len(block) * len(distinct)).reshape(len(block), -1)
        np.add.at(out, [i for i, _ in block], counts.astype(np.float32) @ self._vectors(distinct))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Language names and their unit prototypes, one row each."""

    names: list[str]
    prototypes: np.ndarray
    encoder: ProfileEncoder

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its cosine, with negative ones as 0."""
        profiles = _unit(self.encoder.encode(texts))
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = profiles @ self.prototypes.T
        best = cosines.argmax(axis=1)
        some = profiles.any(axis=1)
        names = [self.names[b] if ok else UNKNOWN for b, ok in zip(best, some)]
        return names, np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)


def fit_languages(documents: DataFrame, max_documents: int = 5_000, dimensions: int = 512,
                  id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn one prototype per language from about ``max_documents`` texts of each.

    Rows with a null language or text teach nothing.  Tasks bundle their own
    texts; only one sum per language and task is combined.
    """
    labelled = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                                F.col(lang_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    encoder = ProfileEncoder(dimensions)
    if not sizes:
        return LanguageModel([], np.empty((0, dimensions)), encoder)
    chosen = F.lit(False)
    for name, n in sizes.items():
        chosen |= (F.col("lang") == name) & in_sample("id", max_documents, n)

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            units = _unit(encoder.encode(list(batch["text"])))
            for name, rows in batch.groupby("lang").indices.items():
                sums[name] = sums.get(name, 0) + units[rows].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [s.tolist() for s in sums.values()]})

    parts = labelled.where(chosen).mapInPandas(bundle, "lang string, bundle array<double>")
    summed = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("v")).collect()
    rows = sorted(rows, key=lambda r: r.lang)
    return LanguageModel([r.lang for r in rows], _unit(np.array([[x.v for x in r.v] for r in rows])), encoder)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """All columns of the documents plus ``lang_pred`` and ``score``, replacing columns of those names."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    marked = documents.withColumn("_language", predict.asNondeterministic()(F.col(text_column)))
    return marked.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}) \
        .drop("_language")
