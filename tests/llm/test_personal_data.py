"""Test PII span detection against reference regexes, and the label model against known reliabilities.

All names, addresses, numbers and keys in this module are synthetic.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallywave.llm.label_model import estimate_reliabilities
from tallywave.llm.personal_data import find_candidates, fit_span_classifier
from tallywave.runtime import checkpoint_to_shared_dir
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents
from tests.llm.test_spans import reference_mask_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def find_spans(spark, rows):
    candidates_df = checkpoint_to_shared_dir(find_candidates(documents(spark, rows)))
    return fit_span_classifier(candidates_df).spans(candidates_df).collect()


def test_spans_marked_certain_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = "a@b.c x.y@z _ 😀 é @ . - + +1 (20) 255 256 007 1.2 .3.4 4111111111111111 4111-1111 1111 555-0100".split()
    rows = [
        (i, "".join(rng.choices([*fragments, *"  \n"], k=rng.randrange(60))))
        for i in range(400)
    ]
    rows += [*EDGE_CASE_ROWS, (500, "é 10.0.0.1 a@b.cd, " * 700)]
    actual = Counter(
        (doc_id, tuple(span[:3] for span in spans if span.certain))
        for doc_id, spans in find_spans(spark, rows)
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000,
        "1 " * 100_000,
        "Aa1" * 70_000,
        "x@" + "y." * 100_000 + "z",
    ]
    spans_by_id = dict(find_spans(spark, list(enumerate(texts))))
    assert [
        [span[:3] for span in spans_by_id[i] if span.certain] for i in range(5)
    ] == [[]] * 4 + [[("email", 0, 200_003)]]


def test_labeling_functions_detect_pii_without_false_positives(spark):
    expected = {
        "Please ask Dr. Maria Quill about it.": [("name", "Maria Quill")],
        "My name is Zorvan Plimb, born on 1990-02-03.": [
            ("birthdate", "1990-02-03"),
            ("name", "Zorvan Plimb"),
        ],
        "She lives at 12 Elm Tree Road now.": [("address", "12 Elm Tree Road")],
        "Call me at (202) 555-0100 today.": [("phone", "(202) 555-0100")],
        "+1 (202) 555-0100 20240101": [("phone", "+1 (202) 555-0100 20240101")],
        "It is 3782 822463 10005.": [("card", "3782 822463 10005")],
        "4532015112830366 2031 on the card": [("card", "4532015112830366 2031")],
        "SSN: 123-45-6789": [("ssn", "123-45-6789")],
        "Pay to GB82 WEST 1234 5698 7654 32 soon.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': [
            ("secret", "0a1b2c3d4e5f60718293a4b5c6d7e8f9")
        ],
        "use password=hunter2x here": [("secret", "hunter2x")],
        "4532015112830367": [],
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9": [],
        "The General Public License was out on 2007-06-29, see Green Valley.": [],
        "Part number 000-12-3456, colour: yellow": [],
    }
    texts = list(expected)
    for doc_id, spans in find_spans(spark, list(enumerate(texts))):
        assert [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ] == expected[texts[doc_id]]


def test_masking_replaces_only_detected_spans(spark):
    texts = [
        "😀 Ask Dr. Maria Quill:\nmq@example.org, 10.0.0.1@host.example",
        "é 10.0.0.1 a@b.cd, " * 700,
    ]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    classifier = fit_span_classifier(find_candidates(docs_df))
    masked_df = classifier.masked(docs_df)
    expected = [
        "😀 Ask Dr. <NAME>:\n<EMAIL>, <EMAIL>",
        reference_mask_spans(texts[1], find_reference_spans(texts[1])),
    ]
    assert masked_df.columns == docs_df.columns and collect_row_counts(
        masked_df
    ) == collect_row_counts(documents(spark, [*enumerate(expected), *EDGE_CASE_ROWS]))
    assert classifier.masked(documents(spark, [])).collect() == []


def test_empty_input_produces_no_spans(spark):
    assert find_spans(spark, []) == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.015)
