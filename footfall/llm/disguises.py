"""Transducers that deobfuscate text and track character offsets back to the original."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import regex

# Characters that resemble an ASCII character but are not mapped to it by Unicode normalisation.
HOMOGLYPHS = {
    "-": "‐‑‒–−",
    ".": "·。｡",
    "A": "ΑА",
    "B": "ΒВ",
    "C": "С",
    "E": "ΕЕ",
    "H": "ΗН",
    "I": "ΙІ",
    "J": "Ј",
    "K": "ΚК",
    "M": "ΜМ",
    "N": "Ν",
    "O": "ΟО",
    "P": "ΡР",
    "S": "Ѕ",
    "T": "ΤТ",
    "X": "ΧХ",
    "Y": "ΥУ",
    "Z": "Ζ",
    "a": "ɑαа",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "g": "ɡ",
    "h": "һ",
    "i": "ιі",
    "j": "ј",
    "l": "ӏ",
    "o": "οо",
    "p": "ρр",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
}

# Spelled-out digits in English, German, French and Spanish.
DIGIT_WORDS = {
    "0": ("zero", "null", "zéro", "cero"),
    "1": ("one", "eins", "un", "uno"),
    "2": ("two", "zwei", "deux", "dos"),
    "3": ("three", "drei", "trois", "tres"),
    "4": ("four", "vier", "quatre", "cuatro"),
    "5": ("five", "fünf", "cinq", "cinco"),
    "6": ("six", "sechs", "seis"),
    "7": ("seven", "sieben", "sept", "siete"),
    "8": ("eight", "acht", "huit", "ocho"),
    "9": ("nine", "neun", "neuf", "nueve"),
}


class Alignment:
    """Maps positions in a transducer's output back to its input."""

    def __init__(self):
        self._starts, self._edits = [0], [(0, 0, 0)]

    def record(self, source_start: int, source_end: int, length: int) -> None:
        """Record that `length` characters replaced a source span. Call in left-to-right order."""
        prev_end, _, prev_source_end = self._edits[-1]
        start = prev_end + source_start - prev_source_end
        self._starts.append(start)
        self._edits.append((start + length, source_start, source_end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest input span that produced the given output span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        end, source_start, source_end = self._edits[
            bisect_right(self._starts, position) - 1
        ]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with the result of `emit`.

    `cue` is an RE2 prefilter that matches any text in which `pattern` matches.
    """

    cue: str
    pattern: regex.Pattern
    emit: Callable[[regex.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace_match(match: regex.Match) -> str:
            replacement = self.emit(match)
            if len(replacement) != len(match[0]):
                alignment.record(*match.span(), len(replacement))
            return replacement

        return self.pattern.sub(replace_match, text), alignment


_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_WORD_TO_DIGIT = {word: digit for digit, words in DIGIT_WORDS.items() for word in words}


@cache
def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return folded if folded.isascii() else character


def _build_bracketed_pattern(alternatives: str) -> str:
    return rf"[\[({{<] ?(?:{alternatives}) ?[\])}}>]"


def _compile_ignore_case(pattern: str) -> regex.Pattern:
    return regex.compile(pattern, regex.IGNORECASE)


_NON_LATIN_PATTERN = "[^\x01-\x7f\u00c0-\u024f]"
_AT, _DOT = "at|arroba|arobase", "dot|punkt|punto"
_OBFUSCATED_AT_PATTERN = rf"{_build_bracketed_pattern(f'{_AT}|@')}|_(?:{_AT})_"
_OBFUSCATED_DOT_PATTERN = (
    rf"{_build_bracketed_pattern(f'{_DOT}|point|[.]')}|_(?:{_DOT})_| (?:{_DOT}) "
)
_DOMAIN_CHAR_PATTERN = "[a-z0-9-]"
_DIGIT_WORD_PATTERN = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_SPELLED_DIGIT_PATTERN = rf"(?<!\p{{L}})(?:{_DIGIT_WORD_PATTERN})(?!\p{{L}})"
_DIGIT_SEPARATOR_PATTERN = "[ ().,-]{0,3}"

TRANSDUCERS = (
    Transducer(
        _NON_LATIN_PATTERN,
        regex.compile(_NON_LATIN_PATTERN),
        lambda m: _fold_to_ascii(m[0]),
    ),
    Transducer(
        f"(?i){_OBFUSCATED_AT_PATTERN}",
        _compile_ignore_case(rf" {{0,3}}(?:{_OBFUSCATED_AT_PATTERN}) {{0,3}}"),
        lambda _: "@",
    ),
    # A bare "at" is a common word, so replace it only before a domain and with a second signal: the
    # domain's dot is also obfuscated, the local part is not a plain word, or "AT" is uppercase.
    Transducer(
        rf"(?i) (?:{_AT}|@) {_DOMAIN_CHAR_PATTERN}+(?:\.{_DOMAIN_CHAR_PATTERN}| ?(?:{_OBFUSCATED_DOT_PATTERN})| \. )",
        _compile_ignore_case(
            rf" (?:{_AT}|@) (?={_DOMAIN_CHAR_PATTERN}++(?: ?(?:{_OBFUSCATED_DOT_PATTERN})| \. ))"
            rf"| (?:(?<=[0-9._][a-z0-9]{{1,30}} |[a-z][0-9] )(?:{_AT})"
            rf"|(?<=(?-i:[a-z]) )(?-i:AT)|@) (?={_DOMAIN_CHAR_PATTERN}++\.{_DOMAIN_CHAR_PATTERN})"
        ),
        lambda _: "@",
    ),
    Transducer(
        rf"(?i){_OBFUSCATED_DOT_PATTERN}|[a-z0-9] \. [a-z0-9]",
        _compile_ignore_case(
            rf" {{0,3}}(?:{_OBFUSCATED_DOT_PATTERN}) {{0,3}}"
            rf"| \. (?<=@{_DOMAIN_CHAR_PATTERN}{{1,63}} \. |[0-9] \. (?=[0-9]))"
        ),
        lambda _: ".",
    ),
    # Replace a spelled-out digit only next to another one or in the middle of a number.
    Transducer(
        rf"(?i)(?:^|[^a-z])(?:{_DIGIT_WORD_PATTERN}){_DIGIT_SEPARATOR_PATTERN}(?:{_DIGIT_WORD_PATTERN})(?:$|[^a-z])"
        rf"|[0-9]{_DIGIT_SEPARATOR_PATTERN}(?:{_DIGIT_WORD_PATTERN}){_DIGIT_SEPARATOR_PATTERN}[0-9]",
        _compile_ignore_case(
            rf"(?:,? (?<={_SPELLED_DIGIT_PATTERN},? ))?(?P<word>{_SPELLED_DIGIT_PATTERN})"
            rf"(?:(?={_DIGIT_SEPARATOR_PATTERN}{_SPELLED_DIGIT_PATTERN})|(?<={_SPELLED_DIGIT_PATTERN}{_DIGIT_SEPARATOR_PATTERN}\p{{L}}++)"
            rf"|(?<=[0-9]{_DIGIT_SEPARATOR_PATTERN}\p{{L}}++)(?={_DIGIT_SEPARATOR_PATTERN}[0-9]))"
        ),
        lambda m: _WORD_TO_DIGIT.get(m["word"].lower(), m[0]),
    ),
    Transducer(
        r"(?i)plus ?[0-9]",
        _compile_ignore_case(r"\bplus ?(?=[0-9]{1,3}\b|[0-9]{9})"),
        lambda _: "+",
    ),
)
