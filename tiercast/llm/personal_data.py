"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes and context keywords.
The parsers in ``identifiers`` run only at those positions to find each identifier's boundaries and validate it. No
shuffle is required.
"""

import string
from collections import defaultdict
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tiercast.llm import identifiers
from tiercast.llm.text import map_slices, normalize_text

# Maps each kind of PII to its parser and lowercase anchors. Spans are reported in this order.
KINDS = {
    "email": (identifiers.email, ("@",)),
    "ip": (identifiers.ipv4, tuple(string.digits)),
    "card": (identifiers.card, tuple(string.digits)),
    "phone": (identifiers.phone, ("+",)),
    "spelled_email": (identifiers.spelled_email, ("[at]", "(at)")),
    "ipv6": (identifiers.ipv6, (":",)),
    "local_phone": (
        identifiers.local_phone,
        ("tel", "telephone", "phone", "mobile", "fax", "sms"),
    ),
    "iban": (identifiers.iban, tuple(string.digits)),
    "ssn": (identifiers.social_security_number, ("ssn", "social security")),
    "account": (
        identifiers.account,
        ("account", "acct", "konto", "cuenta", "compte", "passport", "routing"),
    ),
    "credentials": (identifiers.url_credentials, ("://",)),
    "secret": (
        identifiers.secret,
        ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key"),
    ),
    "address": (
        identifiers.street_address,
        ("street", "avenue", "road", "boulevard", "lane", "drive", "terrace"),
    ),
}

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in KINDS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, text_lower: str) -> list[tuple[str, int, int]]:
    min_starts = defaultdict(int)
    spans_by_kind = defaultdict(list)
    for last_index, (length, parsers) in _build_anchor_automaton().iter(text_lower):
        start = last_index + 1 - length
        for kind, parser in parsers:
            if start >= min_starts[kind] and (
                candidate := parser(text, start, last_index + 1, min_starts[kind])
            ):
                min_starts[kind] = candidate.end
                if candidate.valid:
                    spans_by_kind[kind].append((kind, candidate.start, candidate.end))
    return [span for kind in KINDS for span in spans_by_kind.get(kind, ())]


def find_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return each text's PII spans as ``(kind, start, end)``, ordered by kind and then by start.

    Offsets are in code points, and ``end`` is exclusive.
    """
    return [
        _scan_text(text.as_py(), text_lower.as_py())
        for text, text_lower in zip(texts, pc.ascii_lower(texts))
    ]


def personal_data_spans(text: Column | str = "text") -> Column:
    """Return the ``kind``, ``start`` and ``end`` of every PII span in the full text. Null or empty text has no spans.

    Spans of the same kind never overlap, as the leftmost match takes precedence. Spans of different kinds may overlap.
    """
    schema = "array<struct<kind string, start bigint, end bigint>>"
    return map_slices(
        lambda texts: pa.array(find_spans(texts), _SPANS), schema, normalize_text(text)
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts = []
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _redact_texts(texts: pa.Array) -> pa.Array:
    """Return redacted texts, with null for the unchanged majority to avoid serializing them back to the JVM."""
    texts_with_spans = zip(texts, find_spans(texts))
    return pa.array(
        [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and labeled with the first span's kind. If ``n_chars`` exists, it is recomputed for
    redacted texts. Texts without PII, null texts, duplicate rows and other columns are preserved. Empty input yields
    empty output.
    """
    redacted_text = map_slices(_redact_texts, "string", normalize_text())
    updates = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            F.length(redacted_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)
