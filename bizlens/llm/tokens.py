"""Token ids of whole texts with a byte-level BPE tokenizer file.

Most of a corpus is the same words again, so each task keeps the ids of the words it has
met. Byte-level BPE never joins the end of a word with a single blank after it, so a text is
divided there, and the ids are those of the whole text. The exception is a blank amid other
white space: a text with a word that begins with white space is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from functools import lru_cache

import numpy as np

TOKENIZER = "byte_bpe_50k"
KEPT_WORDS = 500_000

#: How the tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer in ``folder`` (without a file ending), by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


class Encoder:
    """Encodes texts to little-endian ids of ``dtype``, without adding special tokens.

    New pieces go to the faster tiktoken, which reads the same vocabulary as ranks. Texts that
    spell out a special token go to the tokenizer itself; with ``plain`` they are ordinary
    text, so that no text yields a special token's id.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{path}.json")
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = Encoding(TOKENIZER, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special and not plain else None
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)  # bytes of each token
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each with a blank before it, from a single call."""
        ids = np.array(self.pieces.encode_ordinary(" " + " ".join(words)), self.dtype)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 1
        coded, width = ids.tobytes(), self.dtype.itemsize
        stops = (cuts * width).tolist()
        self.known.update(zip(words, map(coded.__getitem__, map(slice, [0, *stops[:-1]], stops))))

    def _whole(self, text: str) -> bytes:
        if self.special and self.special.search(text):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array(self.code, self.pieces.encode_ordinary(text)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for text in texts:
            # runs of blanks are tokens of their own
            if "  " in text or text.endswith(" ") or self.special and self.special.search(text):
                out.append(self._whole(text))
                continue
            first, *words = text.split(" ")
            ids = list(map(self.known.get, words))
            if None in ids:
                new = {w for w, i in zip(words, ids) if i is None}
                if any(w[:1].isspace() for w in new):  # never kept, so always new
                    out.append(self._whole(text))
                    continue
                self._learn(list(new))
                ids = map(self.known.__getitem__, words)
            out.append(self._whole(first) + b"".join(ids))
        return out


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """One encoder of each kind for each Python worker."""
    return Encoder(path, plain)
