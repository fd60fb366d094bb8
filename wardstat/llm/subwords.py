"""Sampled subword segmentations that are reproducible and decode losslessly.

Every text is a lattice of vocabulary pieces.  Forward filtering adds up the
weight of all ways to reach each position; backward sampling then walks from
the end, choosing each piece by its share of that weight.  This draws from the
exact distribution over segmentations, in which a piece weighs one over its
rank in the vocabulary, to the power ``sharpness``.  Random numbers depend on
the seed, the row's key and the place in the text only, so any run, in any
partitioning, draws the same segmentation for the same row.

No piece spans a word start or a line end, so lattices are built once per distinct word of a
batch and sampled for all of its occurrences together.  Characters without a
piece are written as bytes, as is a literal word-start mark, which keeps
decoding exact.  A null text gives null, an empty text no pieces.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space in the vocabulary
WORD = re.compile(" *[^ \n]+|\n| +")
SCALE = 1 << 32  # shares are integers up to this, so they do not depend on what else is in a batch


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class SubwordSampler:
    """Samples with the vocabulary of a sentencepiece model that has byte pieces.

    The file is read once, where the job is set up, so executors need no access to it.
    """

    def __init__(self, path: str, sharpness: float = 1.0, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.seed, self.size = seed, model.get_piece_size()
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        self.content = [b""] * self.size  # what each piece stands for in UTF-8
        for byte, i in self.byte_ids.items():
            self.content[i] = bytes([byte])
        self.rare = -sharpness * math.log(self.size)  # of each byte of a character without a piece
        # pieces as a tree of characters: a step is (node, character), its target holds a piece or -1
        steps: dict[tuple[int, int], int] = {}
        piece, weight = [-1], [0.0]
        for rank, i in enumerate(plain):
            text = model.id_to_piece(i).replace(MARK, " ")
            self.content[i] = text.encode()
            if "\n" in text or " " in text.lstrip(" "):
                raise ValueError("the vocabulary has pieces that span words")
            node = 0
            for char in text:
                node = steps.setdefault((node, ord(char)), len(piece))
                if node == len(piece):
                    piece.append(-1)
                    weight.append(0.0)
            piece[node], weight[node] = i, -sharpness * math.log(rank + 2)
        keys = np.array([(node << 21) + char for node, char in steps], np.int64)
        order = np.argsort(keys)
        self.steps, self.targets = keys[order], np.array(list(steps.values()), np.int64)[order]
        self.piece, self.weight = np.array(piece, np.int32), np.array(weight)

    def _edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First character, length, piece and log weight of every piece found in the
        characters; ``ends`` holds the end of the word that each character lies in."""
        at, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        length = 0
        while len(at):
            key = (node << 21) + chars[at + length]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[step] == key
            length += 1
            node = np.where(known, self.targets[step], 0)
            piece = self.piece[node]
            if length == 1:
                alone = at[piece < 0]
                codes = chars[alone]
                n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                found.append((alone, length, (self.size + codes).astype(np.int32), self.rare * n_bytes))
            real = piece >= 0
            found.append((at[real], length, piece[real], self.weight[node[real]]))
            on = known & (at + length < ends[at])
            at, node = at[on], node[on]
        found.reverse()  # long pieces tend to weigh most, so sampling looks at them first
        lengths = np.repeat(np.array([f[1] for f in found], np.int32), [len(f[0]) for f in found])
        return (np.concatenate([f[0] for f in found]), lengths, np.concatenate([f[2] for f in found]),
                np.concatenate([f[3] for f in found]))

    def _lattice(self, words: list[str], lengths: np.ndarray):
        """Forward filtering of all words at once, from each word's start on.

        Gives each word's first character, each character's first way in, and for every way
        in the shares up to and with it (rising to ``SCALE`` at each character), its length
        and its piece.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        firsts = np.cumsum(lengths) - lengths
        begin = np.repeat(firsts, lengths)
        start, length, piece, weight = self._edges(chars, begin + np.repeat(lengths, lengths))
        last = start + length - 1
        depth = last - begin[last]
        order = np.argsort(depth * len(chars) + last, kind="stable")
        start, length, piece, weight, last = start[order], length[order], piece[order], weight[order], last[order]
        new = np.flatnonzero(np.diff(last, prepend=-1))  # the first way into each position
        levels = np.searchsorted(depth[order[new]], np.arange(lengths.max() + 1))
        before = np.where(start > begin[start], start - 1, len(chars))
        total = np.zeros(len(chars) + 1)  # the log weight of all ways to each position; the last stands for a word start
        for low, high in zip(levels, levels[1:]):
            ways = slice(new[low], new[high] if high < len(new) else len(last))
            total[last[new[low:high]]] = np.logaddexp.reduceat(total[before[ways]] + weight[ways], new[low:high] - new[low])
        shares = (np.exp(total[before] + weight - total[last]) * SCALE).astype(np.int64)
        sums = np.cumsum(shares)
        bounds = sums - np.repeat((sums - shares)[new], np.diff(new, append=len(last)))
        bounds[np.append(new[1:], len(last)) - 1] = SCALE
        ways_in = np.empty(len(chars), np.int64)
        ways_in[last[new]] = new
        return firsts, ways_in, bounds, length, piece

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray | None]:
        """The sampled piece ids of each text; ``keys`` are 64-bit integers, one per row."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        counts = [len(w) for w in words]
        word = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sum(counts))
        if not numbers:
            return [None if t is None else np.empty(0, np.int32) for t in texts]
        lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
        firsts, ways_in, bounds, length, pieces = self._lattice(list(numbers), lengths)
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        random = _mix(np.repeat(_mix(np.asarray(keys).astype(np.uint64) + np.uint64(self.seed)), counts)
                      + place.astype(np.uint64))
        active, end, drawn = np.arange(len(word)), lengths[word], []
        while len(active):
            random = _mix(random + np.uint64(0x9E3779B97F4A7C15))
            draw = (random >> np.uint64(32)).astype(np.int64)
            edge = ways_in[firsts[word[active]] + end - 1]
            behind = np.flatnonzero(bounds[edge] <= draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[bounds[edge[behind]] <= draw[behind]]
            drawn.append((active, pieces[edge]))
            end = end - length[edge]
            more = end > 0
            active, end, random = active[more], end[more], random[more]
        steps = np.zeros(len(word), np.int64)
        for at, _ in drawn:
            steps[at] += 1
        last, ids = np.cumsum(steps) - 1, np.empty(int(steps.sum()), np.int32)
        for back, (at, chosen) in enumerate(drawn):
            ids[last[at] - back] = chosen
        ids, steps = self._with_bytes(ids, steps)
        ends = np.cumsum(np.bincount(np.repeat(np.arange(len(texts)), counts), steps, len(texts)).astype(np.int64))
        return [None if t is None else x for t, x in zip(texts, np.split(ids, ends[:-1]))]

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with bytes in place of characters, and how many each word has then."""
        rare = ids >= self.size
        if not rare.any():
            return ids, counts
        chars = [chr(i).encode("utf-8", "surrogatepass") for i in (ids[rare] - self.size).tolist()]
        width = np.ones(len(ids), np.int64)
        width[rare] = [len(c) for c in chars]
        pieces = np.array([self.byte_ids[b] for b in range(256)], np.int32)
        out = np.repeat(ids, width)
        out[np.repeat(rare, width)] = pieces[np.frombuffer(b"".join(chars), np.uint8)]
        return out, np.add.reduceat(width, np.cumsum(counts) - counts)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of piece ids."""
        if ids is None or not len(ids):
            return None if ids is None else ""
        return b"".join(map(self.content.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "surrogatepass")[1:]


def segment_documents(documents: DataFrame, sampler: SubwordSampler, id_column: str = "doc_id",
                      text_column: str = "text", block_chars: int = 500_000) -> DataFrame:
    """Per row: its id, the sampled ``pieces`` (ids), and whether they decode to the same text (``lossless``).

    The id seeds each row.  Texts are sampled and decoded block by block in the
    same worker, so only one copy of the vocabulary and one block are held; a text
    longer than ``block_chars`` is a block of its own.  Other columns are dropped.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("key"),
                            F.col(text_column).alias("text"))

    def segment(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // block_chars
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                texts = part["text"].to_pylist()
                pieces = sampler.encode(texts, part["key"].to_numpy())
                lossless = [sampler.decode(p) == t for p, t in zip(pieces, texts)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(pieces, pa.list_(pa.int32())), pa.array(lossless)],
                                                 names=[id_column, "pieces", "lossless"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(segment, f"{id_column} {id_type}, pieces array<int>, lossless boolean")
