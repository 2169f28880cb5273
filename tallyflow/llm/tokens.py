"""Token ids of texts, from the files of the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
#: A single blank between two visible characters always starts a new pre-token in byte-level BPE.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: A word, the marks after it, a single line break and the next line's first word are separate pre-tokens as well.
_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([.,;:!?&%$#*]+)(?:(\n)([^\W\d_]+)([.,;:!?]+)?)?")
#: Marks between a letter and white space, and a line break between such marks and a letter, are separate as well.
_MARKS = re.compile(r"([.,;:!?&%$#*](?<=[^\W\d_].)[.,;:!?&%$#*]*)(?=[ \n])")
_LINE_BREAK = re.compile(r"\n(?<=[.,;:!?&%$#*]\n)(?=[^\W\d_])")
#: Stands before a piece that does not follow a blank.
_JOINED = "\0"
#: Latin letters, digits or common marks alone are one pre-token, which the model codes without further splitting.
_ONE_PRE_TOKEN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ʯ]+|[0-9]+|[.,;:!?&%$#*]+)")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


_BYTE_LETTERS = _byte_letters()
_BLANK = _BYTE_LETTERS[ord(" ")]
_END = END_ID.to_bytes(4, "little")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _UnsafeCut(Exception):
    """A blank beside other white space, which may belong to the same pre-token."""


class _Pieces(dict[str, bytes]):
    """Ids of pieces, asked of ``missing`` where they are not known."""

    def __init__(self, missing: Callable[[str], bytes]):
        self.missing = missing

    def __missing__(self, piece: str) -> bytes:
        return self.missing(piece)


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    Byte-level BPE never merges across a blank that follows a visible character,
    so encoding the pieces between such blanks gives the same ids as encoding the
    whole text, and a frequent word is encoded once.  ``remember`` bounds the
    memory, at about 170 bytes a piece: the half not asked for lately is forgotten.
    """

    def __init__(self, path: str, remember: int = 1_600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # A word or mark that the file adds as a token of its own is found by the tokenizer only.
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.direct = not any(_ONE_PRE_TOKEN.fullmatch(token) for token in added)
        self.remember = remember
        #: Pieces that follow a blank, without it; ``older`` has those asked for before ``known`` was begun.
        self.known, self.older = _Pieces(self._after_blank), {}
        #: Marks, line breaks and words that begin a line.
        self.part = lru_cache(1 << 16)(self._code)

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids and the end id, as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.remember // 2:
            self.known, self.older = _Pieces(self._after_blank), self.known
        text = text or ""
        if _JOINED in text:
            return np.frombuffer(self._code(text) + _END, "<u4")
        # Words without their marks repeat far more often.
        first, *rest = _LINE_BREAK.sub(r"\n \0", _MARKS.sub(r" \0\1", text)).split(" ")
        try:
            coded = [*map(self.known.__getitem__, rest)]
        except _UnsafeCut:
            first, *rest = _SAFE_CUT.split(text)
            # Only the text's last piece can end in white space.
            coded = [*map(self.known.__getitem__, rest[:-1]), *(self._code(" " + piece) for piece in rest[-1:])]
        return np.frombuffer(b"".join([self._code(first), *coded, _END]), "<u4")

    def _after_blank(self, piece: str) -> bytes:
        """Ids of a blank and a piece that is not among the known ones."""
        ids = self.older.pop(piece, None)
        if ids is None:
            if self.direct and piece.isascii() and piece.isalpha():
                ids = self._code_letters(_BLANK + piece)
            elif piece[:1] == _JOINED:
                ids = self._code(piece[1:])
            elif joined := _WORD_AND_MARKS.fullmatch(piece):
                word, *parts = joined.groups("")
                ids = self.known[word] + b"".join(map(self.part, parts))
            elif not piece or piece[0].isspace() or piece[-1].isspace():
                raise _UnsafeCut
            else:
                ids = self._code(" " + piece)
        self.known[piece] = ids
        return ids

    def _code(self, piece: str) -> bytes:
        if not piece:
            return b""
        if self.direct and _ONE_PRE_TOKEN.fullmatch(piece):
            if piece.isascii():
                letters = piece.replace(" ", _BLANK)
            else:
                letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return self._code_letters(letters)
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _code_letters(self, letters: str) -> bytes:
        """Ids of one pre-token that is written in the vocabulary's letters."""
        ids = [token.id for token in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)
