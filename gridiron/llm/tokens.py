"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary.

Byte-pair encoding never merges across a single blank or line break between
two visible characters. A text can therefore be encoded piece by piece, and
each distinct piece only once per worker. The ids equal those of
``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer


def default_vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Byte-level vocabularies write each byte as a printable character: itself if
#: it has a visible Latin-1 form, else the next free code point from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_TEXT = {byte: byte if byte in _VISIBLE else 256 + rank for rank, byte in
              [(sum(b not in _VISIBLE for b in range(byte)), byte) for byte in range(256)]}

#: A word of Latin letters and the punctuation after it: two tokens at least.
_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class PieceEncoder:
    """Encodes texts to little-endian ids, 2 bytes each when the vocabulary
    fits and 4 otherwise. Memory is bounded: a full cache starts anew."""

    def __init__(self, path: str, max_pieces: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._pieces: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}
        self._max_pieces = max_pieces
        # How the vocabulary sees a word after a blank: with a mark before it
        # or not, in lower case or not.
        normalizer = self._tokenizer.normalizer
        seen = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(" Ab") if normalizer else " Ab")
        self._lower = seen[0][0].endswith("ab")
        self._before = seen[0][0][:-2]

    def _direct(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._code, ids).tobytes()

    def _piece(self, piece: str) -> bytes | None:
        """The ids of what follows a blank, or of a line break and what
        follows it. None if white space at an end shows an invalid cut."""
        if word := _WORD.fullmatch(piece):
            line_break, letters, marks = word.groups()
            if self._lower:
                letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_BYTE_TEXT)
            for text in (line_break, marks):
                if text not in self._marks:
                    self._marks[text] = self._direct(text)
            found = self._model.tokenize(letters if line_break else self._before + letters)
            ids = array(self._code, [x.id for x in found]).tobytes()
            return self._marks[line_break] + ids + self._marks[marks]
        if not piece or piece[-1].isspace() or piece[piece[0] == "\n"].isspace():
            return None
        return self._direct(piece if piece[0] == "\n" else " " + piece)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        out: list[bytes] = []
        self._model = self._tokenizer.model
        known = self._pieces
        for start in range(0, len(texts), 100):
            if len(known) > self._max_pieces:
                known.clear()
            for text in texts[start:start + 100]:
                if not text:
                    out.append(b"")
                    continue
                first, *rest = text.replace("\n", " \n").split(" ")
                ids = list(map(known.get, rest))
                if None in ids:
                    for i, (piece, found) in enumerate(zip(rest, ids)):
                        if found is None:
                            found = known.get(piece) or self._piece(piece)
                            if found is None:
                                break
                            ids[i] = known[piece] = found
                if None in ids or not first or first[-1].isspace():
                    out.append(self._direct(text))
                else:
                    out.append(self._direct(first) + b"".join(ids))
        return out


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file; reused by its next tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def as_uint32(ids: bytes, dtype: np.dtype) -> bytes:
    return np.frombuffer(ids, dtype).astype("<u4").tobytes()
