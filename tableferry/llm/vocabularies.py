"""Published tokenizers behind one interface: texts to ids, and ids to the bytes they stand for."""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 * 1024 * 1024


class Vocabulary(ABC):
    """A loaded tokenizer. ``token_bytes`` lists, by id, the bytes that each token stands for."""

    token_bytes: list[bytes]

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space. Special tokens' strings are plain text."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        alphabet = _byte_alphabet()
        entries = self._tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.token_bytes[number] = b"".join(
                alphabet.get(sign, sign.encode()) for sign in entry
            )

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model, which puts the leading space back by itself."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.token_bytes = list(map(self._bytes_of, range(self._model.vocab_size())))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def _bytes_of(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("▁", " ").encode()


FORMATS = {".json": ByteLevelVocabulary, ".model": PieceVocabulary}


@dataclass(frozen=True)
class VocabularyFile:
    """A tokenizer's file in memory, so that only the machine that starts a job needs to have it."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "VocabularyFile":
        path = Path(path)
        if path.suffix not in FORMATS:
            raise ValueError(f"{path} is no {' or '.join(FORMATS)} file")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Vocabulary:
        return FORMATS[self.suffix](self.content)


def _byte_alphabet() -> dict[str, bytes]:
    """Byte-level entries show visible Latin-1 bytes as they are, and the others from U+0100 on."""
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    hidden = [byte for byte in range(256) if not is_visible[byte]]
    return {
        chr(byte if is_visible[byte] else 256 + hidden.index(byte)): bytes([byte])
        for byte in range(256)
    }
