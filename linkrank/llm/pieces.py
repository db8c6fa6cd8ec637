"""Encode texts with a SentencePiece BPE vocabulary, and decode them.

The vocabulary defines an encoding by merging: from single characters on, the
neighbours whose joint piece scores best become one piece, until none can.  The
same pieces are found from left to right here: take the longest piece that
starts at a position; keep it if merging it together with the piece before gives
back just these two; otherwise try the next shorter one, and step back over the
piece before if none is left.  A position where that happened is never tried
again, so the work grows with the length of the text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkrank.sources import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Encodings of the latest units are remembered: twice so many, each of so many characters at most.
_REMEMBERED, _SHORT = 400_000, 40
_NEVER = float("-inf")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file of ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class PieceCoder:
    """Encoder of one vocabulary.  ``library`` normalises texts and decodes ids."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        self.ids = {lib.id_to_piece(i): i for i in every
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._matches = ahocorasick.Automaton()
        for piece in self.ids:
            self._matches.add_word(piece, len(piece) - 1)
        self._matches.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1)
                                     if piece[:n] in self.ids), piece[:1])
                        for piece in self.ids if len(piece) > 1}
        self._words, self._parts = self._patterns()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.longest_fit = lru_cache(1 << 18)(self._longest_fit)

    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """Two ways to cut a text where no piece can reach across.

        The first cuts at white space, as far as pieces allow; the second, for
        units that are still long, around characters that no longer piece holds.
        """
        longer = [p for p in self.ids if len(p) > 1]
        inside = set("".join(longer))
        alone = "".join(map(re.escape, sorted(set(self.ids) - set(longer) - inside)))
        breaks = "".join(sorted(set("\t\n\r") - inside))
        words = re.compile(f"[{breaks}]+|[^{breaks}]+" if breaks else "(?s:.+)")
        if not any(SPACE in piece.lstrip(SPACE) for piece in longer):
            words = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]+")
        return words, re.compile(f"[{alone}]|[^{alone}]+" if alone else "(?s:.+)")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours first."""
        parts, score = list(text), self.scores.get
        joint = [score(a + b, _NEVER) for a, b in pairwise(parts)]
        while joint and (best := max(joint)) > _NEVER:
            i = joint.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(joint):
                joint[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging the text of two neighbours gives these two again."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def _longest_fit(self, before: str, piece: str) -> str:
        """The longest start of ``piece`` that is a piece and fits; '' if none does."""
        while piece and not self.fits(before, piece):
            piece = self.shorter.get(piece, "")
        return piece

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text; characters outside the vocabulary stand alone."""
        # of the matches that start at one place the longest ends last and stays in the dict
        last_of = {last - more: last for last, more in self._matches.iter(text)}
        failed, any_failed = bytearray(len(text) // 8 + 1), False
        pieces, before, at = [], "", 0
        longest_fit, size = self.longest_fit, len(text)
        piece = text[:last_of.get(0, 0) + 1]
        while at < size:
            piece = longest_fit(before, piece)
            end = at + len(piece)
            if not piece:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                last = pieces.pop()
                at -= len(last)
                before, piece = pieces[-1] if pieces else "", self.shorter.get(last, "")
            elif any_failed and failed[end >> 3] >> (end & 7) & 1:
                piece = self.shorter.get(piece, "")
            else:
                pieces.append(piece)
                before, at = piece, end
                piece = text[at:last_of.get(at, at) + 1]
        return pieces

    def _in_bytes(self, character: str) -> bytes:
        """Ids of a character outside the vocabulary, one for each of its bytes."""
        return np.array([self.byte_ids[b] for b in character.encode()], np.int32).tobytes()

    def _new_unit(self, unit: str) -> bytes:
        """The ids of a unit that is not among the latest ones."""
        if len(unit) > _SHORT and len(parts := self._parts.findall(unit)) > 1:
            return b"".join([self._known.get(part) or self._new_unit(part) for part in parts])
        ids = self._older.get(unit)
        if ids is None:
            ids = b"".join([self._packed.get(piece) or self._in_bytes(piece) for piece in self.split(unit)])
        if len(unit) <= _SHORT:
            if len(self._known) >= _REMEMBERED:
                self._known, self._older = {}, self._known
            self._known[unit] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as int32, without begin or end ids."""
        return np.frombuffer(b"".join(
            [self._known.get(unit) or self._new_unit(unit)
             for unit in self._words.findall(self.library.normalize(text))]), np.int32)


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list per array."""
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encoded_texts(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text",
                  ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text and the text that these ids decode to.

    A null text has no ids, like an empty one, and decodes to an empty text.
    Columns of ``docs`` with the names of the two new ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir))
    coders: list[PieceCoder] = []

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(texts: pa.Array) -> pa.Array:
        if not coders:
            coders.append(PieceCoder(model.value))
        ids = [coders[0].encode(text.as_py() or "") for text in texts]
        back = [coders[0].library.decode(x.tolist()) for x in ids]
        return pa.StructArray.from_arrays([id_lists(ids), pa.array(back, pa.string())], ["ids", "decoded"])

    both = coded(text_col)
    return docs.withColumns({ids_col: both["ids"], decoded_col: both["decoded"]})


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded_texts(docs).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
