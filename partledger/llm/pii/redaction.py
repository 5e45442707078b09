"""Detect or redact PII in documents. Each text is processed within its input partition, without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm.documents import collect_deterministic_sample, text_or_empty
from partledger.llm.pii.detector import Detector, default_detector
from partledger.llm.pii.patterns import KINDS, Span
from partledger.llm.tasks import make_text_udf

MAX_EXAMPLES = 20_000

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"


def fit_detector(annotated_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Detector:
    """Fit a detector to at most ``max_examples`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""
    rows = collect_deterministic_sample(
        annotated_df.select(text_or_empty().alias("text"), "spans"), max_examples
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in rows
    ]
    return Detector.fit(examples)


def detect_pii(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Add a ``spans`` column of detected PII (``kind``, ``start``, ``end``, ``is_base``), sorted by kind and offset.

    Base spans are the emails, IPv4 addresses, card numbers and international phone numbers that match strict patterns
    and pass validation; they are always included. The detector adds other formats and kinds. Offsets are in code
    points.

    Null or empty texts have no spans, and long texts are not truncated. Ties between overlapping candidates are broken
    by kind order, then by leftmost position. All rows, including duplicates, and all columns are preserved, except
    that an existing ``spans`` column is overwritten.
    """
    detect_spans = partial(
        _detect_span_records, detector=detector or default_detector()
    )
    return docs.withColumn(
        "spans", make_text_udf(docs.sparkSession, detect_spans, _SPANS_TYPE)("text")
    )


def redact_pii(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts stay null; all rows and other columns are preserved.
    """
    redact_udf = make_text_udf(
        docs.sparkSession,
        partial(_redact_texts, detector=detector or default_detector()),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redact_udf("text"), "text"))


def _detect_span_records(
    texts: list[str], detector: Detector
) -> list[list[tuple[str, int, int, bool]]]:
    def to_records(
        base_spans: list[Span], model_spans: list[Span]
    ) -> list[tuple[str, int, int, bool]]:
        records = [
            *[(*span, True) for span in base_spans],
            *[(*span, False) for span in model_spans],
        ]
        return sorted(records, key=lambda record: (KINDS.index(record[0]), record[1:]))

    return [
        to_records(base_spans, model_spans)
        for base_spans, model_spans in detector.find(texts)
    ]


def _redact_texts(texts: list[str], detector: Detector) -> list[str | None]:
    """Return the redacted texts, using None for unchanged ones to avoid serialising them back to the JVM."""

    def replace_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    spans_per_text = (
        base_spans + model_spans for base_spans, model_spans in detector.find(texts)
    )
    return [
        replace_spans(text, spans) if spans else None
        for text, spans in zip(texts, spans_per_text)
    ]
