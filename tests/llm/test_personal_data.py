"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partledger.llm import queries
from partledger.llm.learning import sigmoid
from partledger.llm.pii.boosting import BoostedTrees, fit_platt_scaling
from partledger.llm.pii.detector import default_detector
from partledger.llm.pii.examples import generate_synthetic_examples
from partledger.llm.pii.patterns import find_base_spans, find_candidate_spans
from partledger.llm.pii.redaction import detect_pii, fit_detector, redact_pii
from tests.llm.support import make_documents, generate_prose, table
from tests.support.tables import values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HEX = "9fceb02d0ae598e95dc970b74767f19372d61af8"
FRAGMENTS = [
    *"@@..  -+(_é0٣",
    "a",
    "b.c",
    "1.2",
    "255",
    "256.",
    "0007.",
    "4111 1111 ",
    "11111111",
    "+49 30 ",
    "x@y.z",
]


def reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char in "0123456789"]
        passes_luhn = (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 16 <= len(digits) <= 19 and passes_luhn,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def found(text):
    ((base_spans, model_spans),) = default_detector().find([text])
    return [
        (span.kind, text[span.start : span.end]) for span in base_spans + model_spans
    ]


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(find_base_spans(text)) == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "7.", "+7(", "a.", ":", "a-1", "a dot "]
)
def test_patterns_avoid_catastrophic_backtracking(unit):
    text = unit * 100_000 + " @ 1"
    start_time = time.process_time()
    assert list(find_base_spans(text)) == [] or unit == "7."
    assert (
        len(list(find_candidate_spans(text))) < len(text)
        and time.process_time() - start_time < 5
    )


def test_boosted_trees_learn_interaction_and_calibrate_to_label_noise():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(6000, 3)).astype(float)
    true_labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    margins = BoostedTrees.fit(
        features[:4000], noisy_labels[:4000], trees=15, depth=2
    ).margins(features[4000:])
    slope, intercept = fit_platt_scaling(margins, noisy_labels[4000:])
    assert np.mean((margins > 0) == true_labels[4000:]) > 0.99
    assert sigmoid(slope * margins + intercept)[
        true_labels[4000:]
    ].mean() == pytest.approx(0.9, abs=0.03)


def test_detector_precision_and_recall_on_held_out_examples():
    examples = list(generate_synthetic_examples(600, seed=99))
    results = list(
        zip(examples, default_detector().find([text for text, _ in examples]))
    )
    recall = np.mean(
        [
            span in base_spans + model_spans
            for (_, true_spans), (base_spans, model_spans) in results
            for span in true_spans
        ]
    )
    precision = np.mean(
        [
            span in true_spans
            for (_, true_spans), (_, model_spans) in results
            for span in model_spans
        ]
    )
    assert recall > 0.98 and precision > 0.98


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You can call 4155550132 after six.", [("phone", "4155550132")]),
        ("Your order number 4155550132 has shipped.", []),
        ("Our desk is at (212) 555-0187, second floor.", [("phone", "(212) 555-0187")]),
        (
            "Write to jane [at] example [dot] org today.",
            [("email", "jane [at] example [dot] org")],
        ),
        (
            "It came from 2001:db8::8a2e:370:7334 at 12:30:45.",
            [("ip", "2001:db8::8a2e:370:7334")],
        ),
        (f'token = "{HEX}"', [("secret", HEX)]),
        (f"Fixed in commit {HEX}.", []),
        ("SSN: 078-05-1120", [("national_id", "078-05-1120")]),
        (
            "Pay to DE89 3704 0044 0532 0130 00 by Friday.",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "From 2019-03-14 to 14.03.2021 sales rose to 1 250 000, pi is 3.14159265.",
            [],
        ),
    ],
)
def test_detection_uses_format_and_context(text, expected):
    assert found(text) == expected


def test_sample_corpus_output_includes_all_base_spans(spark, sample_dir):
    texts_by_id = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    rows = values(queries.personal_data_spans(spark, sample_dir))
    assert [row[0] for row in rows] == list(texts_by_id)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_base_spans(texts_by_id[doc_id])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(serialized).encode()).hexdigest() and set(
            serialized
        ) <= set(spans.split(","))
        assert not spans or re.search(
            "[0-9]{3}|@|[0-9a-f]{20}|[0-9][.]", texts_by_id[doc_id]
        )


def test_redaction_handles_edge_cases_and_preserves_columns(spark):
    long_text = generate_prose(1, 80_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.co"),
        (3, "+1 10.20.30.40"),
        *[(4, "niño@example.com!")] * 2,
    ]
    expected = [
        (1, None),
        (2, ""),
        (None, "😀 [EMAIL]"),
        (3, "[PHONE]"),
        *[(4, "[EMAIL]!")] * 2,
    ]
    docs_df = make_documents(spark, [*rows, (5, f"{long_text} 10.0.0.1")])
    assert values(redact_pii(docs_df)) == values(
        make_documents(spark, [*expected, (5, f"{long_text} [IP]")])
    )
    spans = values(detect_pii(docs_df), "doc_id", "spans")
    assert spans[:3] == [(None, [("email", 2, 8, True)]), (1, []), (2, [])]


def test_empty_input_returns_no_rows(spark):
    assert (
        detect_pii(make_documents(spark, [])).isEmpty()
        and redact_pii(make_documents(spark, [])).isEmpty()
    )


def test_fit_detector_learns_from_annotated_rows(spark):
    rows = [
        (f"badge {number}", [("national_id", 6, 15)])
        for number in range(700_000_000, 700_000_060)
    ]
    rows += [
        (None, None),
        *[(f"badge {number}", []) for number in range(100_000_000, 100_000_060)],
    ]
    detector = fit_detector(
        table(
            spark,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
            rows,
        )
    )
    assert list(detector.find(["badge 712345678", "badge 112345678"])) == [
        ([], [("national_id", 6, 15)]),
        ([], []),
    ]
