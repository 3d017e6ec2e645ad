"""Splitting texts into the words that byte-level vocabularies merge within."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
import tiktoken

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Below this character, letters are the same in every version of Unicode.
SETTLED = "ɐ"


def _settled_words() -> re.Pattern:
    """``WORDS`` with its classes written out below ``SETTLED``, which the standard library searches faster."""
    known = list(map(chr, range(ord(SETTLED))))
    letters, numbers, spaces = ("".join(re.escape(c) for c in known if regex.fullmatch(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_SETTLED_WORDS = _settled_words()
_UNSETTLED = re.compile(f"[^\0-{chr(ord(SETTLED) - 1)}]")


def find_words(text: str) -> list[str]:
    """The words of ``text``, white space included, so that they join to it again."""
    return (WORDS if _UNSETTLED.search(text) else _SETTLED_WORDS).findall(text)


def word_encoder(vocabulary: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Ids of a single word by a byte-level vocabulary whose ids are its merge ranks.

    The split pattern is not applied again, so a word may have any length.
    """
    return tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=vocabulary, special_tokens={})._encode_single_piece
