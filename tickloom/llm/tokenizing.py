"""Encode text as token ids using a Hugging Face ``tokenizers`` definition file."""

from __future__ import annotations

import re
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from tickloom.llm.texts import TextBuffer, WordSpans
from tickloom.llm.word_cache import MAX_CACHED_WORDS, WordCache

# A plain word is Latin-1 letters with an optional trailing comma or period. The probes cover every such letter.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PLAIN_PROBES = [
    probe
    for letter in map(chr, range(256))
    for probe in (letter, f"{letter}ing.", f"Un{letter}{letter}ed,")
    if _PLAIN_WORD.fullmatch(probe)
]
_SPACING_PROBE = " It's  a\ttest,\nof 12 é-words. "

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, packed as four bytes each.

    A vocabulary with an end-of-word suffix ignores whitespace between words, so each distinct word is
    encoded once and cached. If the probe strings confirm that the output is identical, plain words also
    skip the library's normalization and pre-tokenization, which cost four times as much as the BPE merges.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = bool(getattr(self._model, "end_of_word_suffix", None)) and (
            self._full(_SPACING_PROBE)
            == b"".join(map(self._full, _SPACING_PROBE.split()))
        )
        self._shortcut = self._by_word and all(
            self._full(probe)
            == b"".join(
                map(self._merged, _PLAIN_WORD.fullmatch(probe.lower()).groups())
            )
            for probe in _PLAIN_PROBES
        )
        self._marks = {
            punctuation: self._full(punctuation) for punctuation in ("", ".", ",")
        }
        self._cache = WordCache(cached_words)

    def encode(self, column: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                [
                    self._full(text.decode(errors="replace"))
                    for text in column.to_pylist()
                ],
                pa.binary(),
            )
        words = WordSpans(TextBuffer(column))
        return self._cache.texts(words.column(), words.bounds, self._encode_word)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode(errors="replace")
        if not (self._shortcut and (match := _PLAIN_WORD.fullmatch(word))):
            return self._full(word)
        normalized = match[1].lower()
        if normalized == word:
            return self._merged(word)
        return (
            self._cache.word(normalized.encode(), self._encode_word)
            + self._marks[match[2]]
        )

    def _full(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        return _pack_ids([token.id for token in self._model.tokenize(word)])
