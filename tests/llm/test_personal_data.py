import hashlib
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tiercast.llm.personal_data import find_spans, redact_personal_data
from tiercast.llm.queries import COUNTED_KINDS, personal_data_report

# All identifiers and credentials in this file are synthetic test data.
TEXT_FRAGMENTS = [
    *"0125 9.-+@()a_%é\n",
    "255",
    "256",
    "1.2.3",
    "a@b.c",
    "4111111111111111",
    "4111 1111",
    "+49 30",
    "000",
]
CONTEXTUAL_PII_CASES = {
    "mail ann [at] example [dot] org.": ("spelled_email", "ann [at] example [dot] org"),
    "host 2001:db8::8a2e:370:7334, up": ("ipv6", "2001:db8::8a2e:370:7334"),
    "Tel.: (030) 555 01 23.": ("local_phone", "(030) 555 01 23"),
    "pay GB82 WEST 1234 5698 7654 32 TODAY": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "SSN is 078-05-1120": ("ssn", "078-05-1120"),
    "Account no. 00-12345678 closed": ("account", "00-12345678"),
    "ftp://ann:hunter2@localhost/": ("credentials", "ann:hunter2"),
    'AUTH_TOKEN = "a1b2c3d4e5f6";': ("secret", "a1b2c3d4e5f6"),
    "İ lives at 221B Upper Baker Street, London": (
        "address",
        "221B Upper Baker Street",
    ),
}
NON_PII_TEXT = (
    "Version 1.2.3 of 2021-03-04 at 12:30:45 costs +5 (or 1,000.50); std::vector, a::b, @home, user@localhost, "
    "4111111111111112, 999.1.1.1, GB00 WEST 1234 5698 7654 32, the hotel 5550123456, accounts 12345678, account 42, "
    "token: keyword, SSN 000-12-3456, http://example.org:80/, 3 miles down the road, Main Street"
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_with_regex(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_parsers_match_regex_reference(text):
    (spans,) = find_spans(pa.array([text]))
    assert [span for span in spans if span[0] in PATTERNS] == find_pii_with_regex(text)


@pytest.mark.parametrize(("text", "expected"), CONTEXTUAL_PII_CASES.items())
def test_detects_pii_from_context_and_format(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(pa.array([text]))[0]
    ] == [expected]


def test_no_false_positives_on_pii_like_text():
    assert find_spans(pa.array([NON_PII_TEXT, ""])) == [[], []]


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "a@", "+1 ", ":", "token=", "AB12", "tel ", "Road ", "[at]", "@a."],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(pa.array([unit * 30_000]))
    assert time.process_time() - start_time < 3


def test_redaction_changes_only_personal_data(spark, odd_docs, no_docs):
    redacted_df = redact_personal_data(odd_docs)
    ((doc_id, text, _, _, n_chars),) = Counter(
        row[:5] for row in redacted_df.collect()
    ) - Counter(corpus.EDGE_CASE_ROWS)
    assert (
        text
        == f"{corpus.generate_text(40, 3)} write to <EMAIL> or <PHONE>, card <CARD> at <IP>"
        and n_chars == len(text)
    )
    assert redacted_df.dtypes == odd_docs.dtypes and redacted_df.count() == len(
        corpus.EDGE_CASE_ROWS
    )
    assert redact_personal_data(no_docs).count() == 0
    overlapping_df = spark.createDataFrame(
        [["😀 http://ann:pw1@example.org/ ok"]], "text string"
    )
    assert redact_personal_data(overlapping_df).collect() == [
        ("😀 http://<CREDENTIALS>/ ok",)
    ]


def test_report_contains_span_counts_and_hashes(spark, corpus_dir, sample_root):
    for data_dir in (corpus_dir, str(sample_root / "sf0.01")):
        texts = dict(
            spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
        for row in personal_data_report(spark, data_dir).collect():
            spans = find_pii_with_regex(texts[row.doc_id] or "")
            serialized_spans = ",".join(
                f"{kind}:{start}:{end}" for kind, start, end in spans
            )
            assert list(row[1:5]) == [
                sum(span[0] == kind for span in spans) for kind in COUNTED_KINDS
            ]
            assert row.base_sha256 == hashlib.sha256(
                serialized_spans.encode()
            ).hexdigest() and row.spans.startswith(serialized_spans)
