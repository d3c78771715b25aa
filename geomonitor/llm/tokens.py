"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 600_000

#: Signs that are tokens of their own after a letter or digit.
_CLOSING = ".,;:!?*#$%&)"
#: Special-token brackets, and combining marks that may join an upper-case letter only.
_CASE_MATTERS = re.compile(rb"<\||[\xcc\xcd]")


class WordIds(dict):
    """Ids (little-endian 32-bit, as bytes) of pieces of text between white space.

    For tokenizers that drop white space, ignore case and never join letters to closing signs.
    Ids are looked up once per word and remembered; the memory is emptied when it is full.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        stem = text.rstrip(_CLOSING)
        if stem and len(stem) < len(text) and stem[-1].isalnum():
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        words = text if _CASE_MATTERS.search(text) else text.lower()
        return b"".join(map(self.__getitem__, words.split()))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The word memory of this worker process."""
    return WordIds(definition)


def default_tokenizer() -> str:
    """Path of the lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
