"""Encoding texts word by word with a tokenizer that never merges across white space.

The ids of a text are then the ids of its words (runs of characters other than white space) in order.
Texts repeat words far more often than they bring new ones, so a worker encodes each word once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

#: The tokenizer file that the corpus jobs use; the variable is resolved where the work runs.
WORD_BPE = "$TOKENIZER_DIR/word_bpe_49k.json"

#: Words a worker remembers; beyond it the memory starts anew, which costs time but changes nothing.
REMEMBERED_WORDS = 800_000

#: ``str.split`` also cuts at these four control characters, which are no white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def split_words(text: str) -> list[str]:
    if _SEPARATORS.search(text) is None:
        return text.split()
    return [w for w in _WHITE_SPACE.split(text) if w]


#: Letters and digits below this code point have the same case and class in every Unicode version.
_STABLE = 0x180
_UNUSUAL = re.compile(f"[^!-~\xa1-{chr(_STABLE - 1)}]|[\xadİ]|<\\|")


def _of_class(letter: str) -> str:
    return "".join(chr(c) for c in range(_STABLE) if unicodedata.category(chr(c))[0] == letter)


class WordEncoder:
    """Token ids and token counts of texts, equal to encoding each whole text with the library.

    Most of the library's time goes into normalising and splitting. For plain Latin words both are a
    lower-casing and a match of the tokenizer file's own pattern, so only the merging is left to it;
    any other word takes the library's whole path.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        path = os.path.expandvars(tokenizer_file)
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        normal, splits = spec["normalizer"] or {}, (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._pieces = None
        if ([n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
                and [s["type"] for s in splits] == ["Split", "ByteLevel"]):
            pattern = splits[0]["pattern"]["Regex"]
            for name, letter in (("\\p{L}", "L"), ("\\p{N}", "N")):
                pattern = pattern.replace(name, _of_class(letter))
            self._pieces = re.compile(pattern)
            self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._ids: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """Token ids of one word as little-endian unsigned 32-bit numbers."""
        if self._pieces is None or _UNUSUAL.search(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            ids = []
            for piece in self._pieces.findall(word.lower()):
                if not piece.isascii():
                    piece = self._as_bytes.pre_tokenize_str(piece)[0][0]
                ids += [t.id for t in self.tokenizer.model.tokenize(piece)]
        return array("I", ids).tobytes()

    def ids(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit numbers."""
        words, known = split_words(text), self._ids
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self.encode_word(w)
            return b"".join([known[w] for w in words])
