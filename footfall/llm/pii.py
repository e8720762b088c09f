"""Detection and masking of personally identifiable information (PII), including obfuscated forms.

Each text is searched as is, and again after normalisation by `disguises`. Spans from the second
pass are mapped back, so all offsets refer to the original text.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.disguises import TRANSDUCERS
from footfall.llm.tasks import map_chunks, make_text_udf

PII_TYPES = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear on very long character runs.
_PII_PATTERNS = (
    regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
)
# RE2 prefilters, in `PII_TYPES` order. A text can only contain a type if it matches its prefilter.
_PREFILTER_PATTERNS = ("@", r"[0-9]\.[0-9]+\.[0-9]", "(?:[0-9][ -]?){12}", r"\+[0-9]")
_TLD_PATTERN = regex.compile(r"(?r)\.[A-Za-z]{2,}\Z")

Span = tuple[int, int, int]


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `disguised`) for each row.

    Searches the full text for email addresses, IPv4 addresses, card numbers of 12 to 19 digits that
    pass the Luhn check, and international phone numbers of 9 to 15 digits. Offsets are in code
    points, and `end` is exclusive. Spans may overlap and are sorted by start, kind and end. Null or
    empty texts have no spans. Rows are processed independently, regardless of id.
    """

    def find_spans(chunk):
        spans_per_doc = [
            [
                (PII_TYPES[kind], start, end, obfuscated)
                for (start, kind, end), obfuscated in spans
            ]
            for _, spans in _search(chunk["text"])
        ]
        return [chunk["doc_id"], spans_per_doc]

    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return map_chunks(docs.select("doc_id", "text"), find_spans, schema)


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and take the first span's tag. Texts without PII, including nulls,
    are unchanged. If an `n_chars` column exists, it is recomputed for rows whose text changes.
    """

    def mask(texts):
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in _search(texts)
        ]
        return pa.array(masked, pa.string())

    masked = make_text_udf(docs.sparkSession, mask, "string")("text")
    temp_col = next(
        temp_col
        for n in count()
        if (temp_col := f"masked{n}") not in map(str.lower, docs.columns)
    )
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(temp_col), "n_chars")
    return docs.withColumn(temp_col, masked).withColumns(updates).drop(temp_col)


def _search(texts: pa.Array) -> Iterator[tuple[str | None, list[tuple[Span, bool]]]]:
    """Yield each text (None if no prefilter matches) with its (span, obfuscated) pairs."""
    texts = texts.fill_null("")
    prefilters = (*_PREFILTER_PATTERNS, *(transducer.cue for transducer in TRANSDUCERS))
    hits = np.stack(
        [pc.match_substring_regex(texts, pattern) for pattern in prefilters], axis=1
    ).tolist()
    for value, row_hits in zip(texts, hits):
        if not any(row_hits):
            yield None, []
            continue
        text = value.as_py()
        plain = set(_find_identifiers(text, row_hits[: len(PII_TYPES)]))
        obfuscated = set(_find_obfuscated_identifiers(text, row_hits[len(PII_TYPES) :]))
        yield text, [(span, span not in plain) for span in sorted(plain | obfuscated)]


def _find_obfuscated_identifiers(
    text: str, prefilter_hits: Sequence[bool]
) -> Iterator[Span]:
    normalised, alignments = text, []
    for transducer, has_hit in zip(TRANSDUCERS, prefilter_hits):
        if has_hit or normalised != text:
            normalised, alignment = transducer.apply(normalised)
            alignments.append(alignment)
    if normalised != text:
        for start, kind, end in _find_identifiers(normalised, [True] * len(PII_TYPES)):
            if PII_TYPES[kind] != "email" or _TLD_PATTERN.search(normalised[start:end]):
                for alignment in reversed(alignments):
                    start, end = alignment.source(start, end)
                yield start, kind, end


def _find_identifiers(text: str, enabled: Sequence[bool]) -> Iterator[Span]:
    """Yield (start, kind, end) for the leftmost matches that pass validation for their PII type."""
    for kind, pattern in enumerate(_PII_PATTERNS):
        if enabled[kind]:
            for match in pattern.finditer(text):
                if _is_valid(PII_TYPES[kind], match[0]):
                    yield match.start(), kind, match.end()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _mask_spans(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for (start, kind, end), _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{PII_TYPES[kind].upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
