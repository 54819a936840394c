"""Two kinds of tokenizers that also know the bytes of each of their tokens."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind split a text before merging bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts go to the slower of two libraries with equal results, as the other fails on very long runs of spaces.
_LONG_TEXT = 100_000


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary, from the content of its JSON file; ids must follow the order of merges."""

    def __init__(self, content: bytes):
        letters = _byte_letters()
        file = json.loads(content)
        special = {token["content"] for token in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._safe = Tokenizer.from_str(content.decode())
        self._safe.encode_special_tokens = True
        self.bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes[i] = token
        self.lengths = np.array([len(token) for token in self.bytes], np.int64)

    def encode(self, text: str) -> list[int]:
        if len(text) > _LONG_TEXT:
            return self._safe.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokens:
    """A SentencePiece model, from the content of its file."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in zip(ids, map(self._model.id_to_piece, ids))]
        self.lengths = np.array([len(token) for token in self.bytes], np.int64)

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def load(kind: type, content: bytes):
    """A tokenizer of the given kind, built once in each worker."""
    return kind(content)
