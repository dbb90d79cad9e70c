"""Whole texts to token ids with a public word-level BPE vocabulary, one word at a time.

The vocabulary drops white space and never joins what stands on either side of it, so a
text's ids are its words' ids in a row.  Each task remembers the words it has met, as most of
a corpus repeats them, and leaves none of them behind in its worker.
"""

from __future__ import annotations

from functools import lru_cache
import re
import struct
import unicodedata

from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from dockflow.llm.texts import ASCII_LOWER

# Words remembered by a task, at about 200 bytes each; beyond that it starts anew.
REMEMBERED_WORDS = 250_000
# Letters, then ASCII symbols: two units of the vocabulary's own splitting rule.
_PLAIN = re.compile(rb"([a-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]*)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _model(vocabulary: str) -> Tokenizer:
    model = Tokenizer.from_str(vocabulary)
    model.encode_special_tokens = True  # the names of special tokens are ordinary text
    return model


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers, by a vocabulary in JSON."""

    def __init__(self, vocabulary: str):
        self._whole = _model(vocabulary)
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[bytes, bytes] = {}

    def _unit(self, part: bytes) -> bytes | None:
        """Ids of letters, or of symbols, that the vocabulary treats as one unit."""
        text = part.decode()
        if not part.isascii():
            text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            if not text.isalpha():
                return None
        ids = self._known.get(part)
        if ids is None:
            if not part.isascii():
                text = self._bytes.pre_tokenize_str(text)[0][0]
            ids = self._known[part] = _packed([t.id for t in self._whole.model.tokenize(text)])
        return ids

    def _word(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        letters = self._unit(plain[1]) if plain else None
        if letters is None:
            return _packed(self._whole.encode(word.decode(), add_special_tokens=False).ids)
        return letters + self._unit(plain[2]) if plain[2] else letters

    def __call__(self, text: bytes | None) -> bytes:
        words = (text or b"").translate(ASCII_LOWER).split()
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in set(words):
                if word not in known:
                    known[word] = self._word(word)
            return b"".join(map(known.__getitem__, words))


def largest_id(vocabulary: str) -> int:
    """The largest token id of a vocabulary in JSON."""
    return max(_model(vocabulary).get_vocab().values())


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, some megabytes, which travels to the workers with the functions that use it."""
    return spark.read.text(path, wholetext=True).first()[0]
