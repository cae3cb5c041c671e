"""Public tokenizer files: texts to token ids, and the bytes that each token stands for.

The file's ending tells its library: ``.tiktoken`` ranks, ``.model`` pieces or a ``.json``
description. Special tokens are neither added nor recognised inside texts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass

#: How rank files split texts before merging.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Ranks:
    def __init__(self, content: bytes) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(t) for t in texts]


class _Pieces:
    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_proto=content)
        ids = range(self._pieces.vocab_size())
        # A space is written U+2581, and a single byte <0xHH>.
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, self._pieces.id_to_piece(list(ids)), strict=True)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._pieces.encode(texts, num_threads=1)


class _Description:
    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]


_KINDS = {".tiktoken": _Ranks, ".model": _Pieces, ".json": _Description}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file that travels to the tasks; :meth:`load` opens it there."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        kind = os.path.splitext(path)[1]
        if kind not in _KINDS:
            raise ValueError(f"no tokenizer library for {path}; known endings are {sorted(_KINDS)}")
        with open(path, "rb") as file:
            return cls(kind, file.read())

    @property
    def digest(self) -> str:
        """Names this version of the tokenizer: equal digests give equal tokens."""
        return hashlib.sha256(self.kind.encode() + self.content).hexdigest()

    def load(self):
        """The open tokenizer: ``encode(texts)``, and for ranks and pieces ``token_bytes`` by id."""
        return _KINDS[self.kind](self.content)
