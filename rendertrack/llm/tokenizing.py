"""Token ids of whole texts, with the tokenizers library."""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from codecs import charmap_decode
from functools import lru_cache
from itertools import islice

import numpy as np

#: File of the tokenizer used when a caller names none, in $TOKENIZER_DIR.
DEFAULT_TOKENIZER = "word_bpe_49k.json"

#: Words whose ids a worker remembers (about 100 MB); beyond that it forgets the
#: older half.
REMEMBERED_WORDS = 400_000

ID_TYPE = np.dtype("<u4")

# Byte-level models read bytes as characters: printable ones as they are, the
# others, in order, as those from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
_BYTE_LETTERS = "".join(chr(byte if byte in _PRINTABLE else next(_OTHERS)) for byte in range(256))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TextEncoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space gives a text the ids of its words, one
    after another. Most words of a corpus repeat, so their ids are remembered.
    Whether a tokenizer works that way is found out by a trial; others encode
    each text as a whole.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words = _WordIds(tokenizer)
        trial = "It's a Trial, of 2 words.\nÉté"
        self.by_word = self._whole(trial) == self._by_word(trial)

    def __call__(self, text: str) -> bytes:
        return self._by_word(text) if self.by_word else self._whole(text)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class _WordIds(dict):
    """Packed ids by word, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        # Letters need no splitting, so the model alone can encode them; again
        # a trial tells.
        self.plain_letters = all(self._letters(word) == self._full(word) for word in ("Trial", "Éßœж中"))
        self.plain_stops = self._letters("Trial") + self._full(".,") == self._full("Trial.,")
        # Marks that can end a word; those of special tokens such as <|end|> can't.
        special = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
        self.stops = "".join(mark for mark in string.punctuation if mark not in special)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            for old in list(islice(self, REMEMBERED_WORDS // 2)):
                del self[old]
        head = word.rstrip(self.stops)
        if self.plain_stops and len(head) < len(word) and _ends_in_letter(head):
            ids = self[head] + self[word[len(head) :]]
        elif self.plain_letters and _all_letters(word):
            ids = self._letters(word)
        else:
            ids = self._full(word)
        self[word] = ids
        return ids

    def _letters(self, word: str) -> bytes:
        if word.isascii():
            letters = word.lower()
        else:
            letters, _ = charmap_decode(unicodedata.normalize("NFC", word).lower().encode(), "strict", _BYTE_LETTERS)
        return _packed([token.id for token in self.model.tokenize(letters)])

    def _full(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)


def _ends_in_letter(word: str) -> bool:
    """Whether the last character is a letter and stays one when a tokenizer
    normalises it. Some become a letter and a mark, which then belongs to the
    punctuation after it."""
    return unicodedata.normalize("NFC", word[-1:]).lower()[-1:].isalpha()


def _all_letters(word: str) -> bool:
    """Whether a word has nothing but letters once a tokenizer has normalised it.
    The capital sigma's small letter depends on its place, so it doesn't count."""
    return word.isalpha() and (word.isascii() or "Σ" not in word and unicodedata.normalize("NFC", word).lower().isalpha())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer's JSON definition, made once per worker."""
    from tokenizers import Tokenizer

    return TextEncoder(Tokenizer.from_str(definition))


def read_definition(path: str | None) -> str:
    """The JSON text of a tokenizer file; it travels to the workers with the
    job, so that they need no copy of the file."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return file.read()
