"""Detect license statements in text using ordered signature rules.

A vectorized keyword lookup prefilters each batch, so most texts skip regex matching and the rest are checked against
only a few patterns. No shuffle is required.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiercast.llm.arrays import to_struct_array
from tiercast.llm.columns import with_struct_fields
from tiercast.llm.license_rules import RULES, Evidence, Rule
from tiercast.llm.text import NON_ALPHANUMERIC, map_slices, split_words, normalize_text

# Confidence that a text states its license terms, given a single detection of each evidence type.
CONFIDENCE = {
    Evidence.HINT: 0.3,
    Evidence.NAME: 0.7,
    Evidence.VARIANT: 0.9,
    Evidence.LINK: 0.95,
    Evidence.QUOTE: 1.0,
}

_SCHEMA = (
    "n_words bigint, licenses array<string>, license_score double, "
    "detections array<struct<start bigint, end bigint, rule int, label string, suppressed boolean>>"
)
_DETECTION = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "suppressed": pa.bool_(),
    }
)


class LicenseScanner:
    """Applies license detection ``rules`` to batches of texts."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        self.patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[rule.keyword].append(rule_id)
        self.keywords = pa.array(list(rule_ids_by_keyword), pa.string())
        self.gated = list(rule_ids_by_keyword.values())

    def matches(self, text: str, rule_ids: Iterable[int]) -> list[tuple[int, int, int]]:
        """Return each match's start word, end word and rule id. Words in ``text`` must be joined by single spaces."""
        padded = f" {text} "
        spans = []
        for rule_id in rule_ids:
            start = char_offset = 0
            for match in self.patterns[rule_id].finditer(padded):
                start += padded.count(" ", char_offset, match.start())
                char_offset = match.start()
                spans.append((start, start + match[0].count(" "), rule_id))
        return spans

    def resolved(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Resolve overlapping matches, preferring stronger evidence, then the longer match, then the earlier rule.

        A match is marked as suppressed if it shares any word with an accepted match of higher precedence.
        """

        def precedence(match: tuple[int, int, int]) -> tuple:
            start, end, rule_id = match
            return -self.rules[rule_id].evidence, start - end, rule_id, start

        covered_positions = set()
        detections = []
        for start, end, rule_id in sorted(matches, key=precedence):
            suppressed = not covered_positions.isdisjoint(range(start, end))
            if not suppressed:
                covered_positions.update(range(start, end))
            detections.append(
                (start, end, rule_id, self.rules[rule_id].label, suppressed)
            )
        return sorted(detections)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        word_lists = split_words(texts, NON_ALPHANUMERIC)
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        keyword_ids = (
            pc.index_in(word_lists.values, self.keywords).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        rule_ids_by_row = defaultdict(set)
        for row, keyword_id in zip(
            (np.searchsorted(offsets, hits, "right") - 1).tolist(),
            keyword_ids[hits].tolist(),
        ):
            rule_ids_by_row[row].update(self.gated[keyword_id])

        detections = [[] for _ in range(len(texts))]
        candidate_texts = pc.binary_join(
            word_lists.take(pa.array(list(rule_ids_by_row), pa.int64())), " "
        )
        for (row, rule_ids), text in zip(rule_ids_by_row.items(), candidate_texts):
            detections[row] = self.resolved(self.matches(text.as_py(), rule_ids))
        accepted_rules = [
            [
                self.rules[rule_id]
                for _, _, rule_id, label, suppressed in row_detections
                if label and not suppressed
            ]
            for row_detections in detections
        ]
        return to_struct_array(
            n_words=np.diff(offsets),
            licenses=pa.array(
                [sorted({rule.label for rule in rules}) for rules in accepted_rules],
                pa.list_(pa.string()),
            ),
            license_score=np.array(
                [
                    max([0.0, *(CONFIDENCE[rule.evidence] for rule in rules)])
                    for rules in accepted_rules
                ]
            ),
            detections=pa.array(detections, pa.list_(_DETECTION)),
        )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's full ``text`` and add license detection columns.

    ``detections`` lists every match with its zero-based ``start`` word, exclusive ``end``, ``rule`` index, ``label``
    and whether another match ``suppressed`` it. ``licenses`` holds the sorted distinct labels of unsuppressed matches,
    and ``license_score`` (0 to 1) is the highest confidence among them. ``n_words`` is the word count.

    Null or empty text has no words or detections. Duplicate rows are preserved, empty input yields empty output, and
    existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, map_slices(LicenseScanner(rules), _SCHEMA, normalize_text())
    )
