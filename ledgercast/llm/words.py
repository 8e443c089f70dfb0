"""Tokenize text into 64-bit word hashes so that whole batches can be processed as arrays.

A word is a case-insensitive sequence of letters and digits. In scripts written without spaces, each
character is a word.
"""

import re
from collections.abc import Callable, Iterable

import numpy as np
import xxhash

# Kana and Han ideographs.
_UNSPACED = "\u3041-\u3096\u30a1-\u30fa\u3400-\u4dbf\u4e00-\u9fff"
_WORD = re.compile(f"[{_UNSPACED}]|[^\\W_{_UNSPACED}]+")
_UNSPACED_WORD = re.compile(f"([{_UNSPACED}])")
# Listing the most common characters first and avoiding a leading quantifier lets the regex engine skip ahead quickly.
_PUNCTUATION = re.compile(r"([^a-z \w\t-\r][^a-z \w\t-\r]*)")
_NEEDS_SPACES = re.compile(f"([{_UNSPACED}])|[^\\x00-\\x7f\\w]")
_BEYOND_LATIN_LETTERS = re.compile("[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u024f]")
_ASCII_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Split text into lowercase UTF-8 words, preserving their order."""
    if not text:
        return []
    if not text.isascii() and _BEYOND_LATIN_LETTERS.search(text):
        text = _NEEDS_SPACES.sub(r" \1 ", text)
    return text.lower().encode().translate(_ASCII_TO_SPACES).split()


def split_tokens(text: str | None) -> list[bytes]:
    """Split text into UTF-8 tokens: words in their original case, punctuation sequences and line breaks."""
    if not text:
        return []
    spaced = text if text.isascii() else " ".join(_UNSPACED_WORD.split(text))
    return (
        " ".join(_PUNCTUATION.split(spaced))
        .replace("\n", " \N{PILCROW SIGN} ")
        .encode()
        .split()
    )


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) code point offsets of the words produced by ``split_words``."""
    return [match.span() for match in _WORD.finditer(text)]


def hash_words(
    texts: Iterable[str | None],
    tokenizer: Callable[[str | None], list[bytes]] = split_words,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    digests = [b"".join(map(xxhash.xxh3_64_digest, tokenizer(text))) for text in texts]
    return (
        np.frombuffer(b"".join(digests), "<i8"),
        np.fromiter(map(len, digests), np.int64, len(digests)) // 8,
    )
