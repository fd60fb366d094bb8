"""Byte-level BPE encoding inside tasks."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_DOCUMENT = 0

#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: a
    printable byte is its own Latin-1 letter, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenEncoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` JSON file.

    The file is read once, where the job is set up, so executors need no access
    to it.  The strings of its added tokens get the ids of those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()
        content = json.loads(self.content)
        letters = _byte_letters()
        self.added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        self.ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
                      if piece not in self.added}
        self._encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "added": self.added, "content": self.content, "_encoding": None}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text and the end-of-document id; of that alone for a null or empty text."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                               special_tokens=self.added)
        try:
            ids = self._encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # the pattern runs out of memory on very long white space
            ids = np.array(Tokenizer.from_str(self.content).encode(text, add_special_tokens=False).ids, np.uint32)
        return np.append(ids.astype(np.uint32, copy=False), np.uint32(END_OF_DOCUMENT))
