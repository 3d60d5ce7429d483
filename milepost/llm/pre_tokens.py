"""Byte-level BPE pre-tokenization: English contractions and runs of letters, numbers, whitespace or other characters."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from milepost.llm.arrays import to_byte_buffer
from milepost.llm.tokens import (
    CharClasses,
    Tokens,
    mark_run_starts,
    is_continuation_byte,
    split_tokens,
)

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def get_special_tokens(config: dict) -> list[str]:
    """Return the tokens that are never split. Raise ``ValueError`` if the tokenizer pre-tokenizes differently from us."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if not is_byte_level or has_unsupported_flags or config.get("normalizer"):
        raise ValueError(
            "expected a byte-level tokenizer that neither normalises nor adds or strips spaces"
        )
    return [token["content"] for token in added_tokens]


def byte_level_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


class PreTokenizer:
    def __init__(self, specials: list[str]):
        byte_level = ByteLevel(add_prefix_space=False)

        # Classify a character by which neighbour ByteLevel groups it with, so we match the library's Unicode version.
        def classify(character: str) -> int:
            for char_class, neighbour in (
                (_LETTER, "a"),
                (_NUMBER, "1"),
                (_OTHER, "!"),
            ):
                if len(byte_level.pre_tokenize_str(neighbour + character)) == 1:
                    return char_class
            return _WHITE

        self._classes = CharClasses(classify)
        longest_first = sorted(
            (special.encode() for special in specials), key=len, reverse=True
        )
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: pa.Array) -> Tokens:
        data, offsets = to_byte_buffer(texts)
        specials = [
            match.span()
            for text_span in pairwise(offsets)
            for match in self._specials.finditer(data.data, *text_span)
        ]
        # No splitting rule applies across the boundary of a text or a special token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(specials, np.int64)] = True
        classes = self._classes.of(data)
        is_start = mark_run_starts(classes) | is_boundary[:-1]

        # Split the last whitespace character before a word from its run; if it is a plain space, attach it to the word.
        word_starts = (
            np.flatnonzero(is_start[1:] & (classes[:-1] == _WHITE) & ~is_boundary[1:-1])
            + 1
        )
        last_whitespace = word_starts - 1
        while (is_continuation := is_continuation_byte(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True
        is_start[word_starts[data[last_whitespace] == ord(" ")]] = False

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            match_starts = apostrophes
            for index, byte in enumerate(contraction[1:], start=1):
                match_starts = match_starts[~is_boundary[match_starts + index]]
                match_starts = match_starts[data[match_starts + index] == byte]
            match_ends = match_starts + len(contraction)
            is_start[match_starts + 1], is_start[match_ends[match_ends < len(data)]] = (
                False,
                True,
            )

        for start, stop in specials:
            is_start[start + 1 : stop] = False
        return split_tokens(data, offsets, is_start)
