"""Token ids of texts under a tokenizer file, inside a Python worker."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

from shoreline.llm.words import remember_only

# Words remembered per worker; at about 250 bytes each this bounds their memory.
MAX_WORDS = 1_000_000


class Encoder(dict):
    """Encodes texts; also a cache of words and their ids.

    ``.json`` files are read by ``tokenizers`` and ``.model`` files by
    ``sentencepiece``, without added special tokens, truncation or padding.
    Ids are little-endian unsigned 32-bit integers.

    A tokenizer that gives white space no ids encodes each word by itself, so
    frequent words are encoded once per worker.  Other tokenizers get whole
    texts.  Case is folded only in texts without a ``special`` string, which a
    tokenizer knows in its own case alone.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.by_word = self.folds_case = False
        self.special: list[str] = []
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            processor = SentencePieceProcessor(model_file=path)
            self.encode = lambda text: processor.encode(text, num_threads=1)
        else:
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
            self.by_word = not self.encode(" \t\r\n") and not any(s.split() != [s] for s in self.special)
            self.folds_case = self.encode(ascii_uppercase) == self.encode(ascii_lowercase) and not any(s != s.lower() for s in self.special)
        self._special = [s.encode() for s in self.special]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(word.decode())).tobytes()
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text; NULL counts as empty."""
        if not text:
            return b""
        if self.by_word:
            remember_only(self)
            content = text.encode()  # as bytes, lower() changes A-Z only and split() knows ASCII white space only
            folded = content.lower() if self.folds_case else content
            if any(s in folded for s in self._special):
                folded = content
            return b"".join(map(self.__getitem__, folded.split()))
        return array("I", self.encode(text)).tobytes()


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return Encoder(path)
