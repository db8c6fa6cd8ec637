"""Encode texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file of ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)) as file:
        return file.read()


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for their own code, the characters from
    U+0100 on for the remaining bytes in ascending order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteCoder:
    """Encoder of one vocabulary file.

    Names of special tokens in a text are plain text, or stand for their ids if
    ``special``.
    ``entries`` holds the bytes of every id.  Texts go through the faster of two
    libraries; it cannot take white space of a million characters, the other can.
    """

    def __init__(self, vocabulary: str, special: bool = False):
        self._whole = Tokenizer.from_str(vocabulary)
        self._whole.encode_special_tokens = not special
        byte_of = character_bytes()
        added = {t.content: i for i, t in self._whole.get_added_tokens_decoder().items()}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in self._whole.get_vocab(with_added_tokens=False).items() if token not in added}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens=added if special else {})
        self.entries = [b""] * self._whole.get_vocab_size()
        for token, i in ranks.items():
            self.entries[i] = token

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.int32)
