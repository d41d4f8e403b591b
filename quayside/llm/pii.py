"""PII detection and redaction using only built-in SQL functions.

Well-formed addresses and numbers are always flagged. For less structured PII, candidate patterns
produce overlapping spans, boosted trees score them by format and context, and a calibrated
threshold for each kind filters them. The trees are compiled into one SQL expression, so a corpus
is redacted in a single scan, without a shuffle or a Python worker.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from quayside.llm import boosting
from quayside.llm.frames import unique_column_name
from quayside.llm.pii_candidates import (
    FEATURES,
    FEATURES_SQL,
    CANDIDATE_PATTERNS,
    STRICT_PATTERNS,
    PREFILTER_PATTERN,
)
from quayside.llm.span_sql import let, find_matches, running_max_end, replace_spans
from quayside.storage.checkpoints import checkpoint

KINDS = [*STRICT_PATTERNS, *CANDIDATE_PATTERNS]
# Minimum intersection over union with an annotated span of the same kind for a positive label.
MIN_OVERLAP = 0.8
CALIBRATION_INTERVAL = 4


@dataclass(frozen=True)
class Redactor:
    """Fitted trees, their Platt scaling parameters, and the threshold for each PII kind."""

    trees: list[boosting.Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def score_sql(self) -> str:
        """Return a SQL expression for the probability that the candidate ``span`` is PII."""
        margin = let(
            "features", FEATURES_SQL, boosting.margin_sql(self.trees, "features")
        )
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"


def train_redactor(
    annotated: DataFrame,
    booster: boosting.Booster = boosting.Booster(),
    recall_weight: float = 2.0,
    max_examples: int = 100_000,
) -> Redactor:
    """Train on rows of ``text`` and ``spans``, each span with ``kind``, ``start`` and ``end``.

    Candidates with identical features are aggregated into weighted examples, and at most
    ``max_examples`` of these are sampled by hash. A quarter of the texts is held out for
    calibration. Thresholds maximise the F-beta score on that set, with ``recall_weight`` as beta.
    A kind with no positive held-out candidates is never selected. Null texts are ignored, and null
    ``spans`` are treated as empty.
    """
    intersection = (
        "least(span.end, true_span.end) - greatest(span.start, true_span.start)"
    )
    union = "greatest(span.end, true_span.end) - least(span.start, true_span.start)"
    is_match = (
        f"true_span.kind = span.kind AND {intersection} >= {MIN_OVERLAP} * ({union})"
    )
    texts = checkpoint(annotated.select("text", "spans"))
    examples = texts.selectExpr(
        "*", f"explode({_candidates_sql('text')}) AS span"
    ).selectExpr(
        f"{FEATURES_SQL} AS features",
        f"coalesce(exists(spans, true_span -> {is_match}), false) AS personal",
        f"pmod(xxhash64(text), {CALIBRATION_INTERVAL}) = 0 AS held_back",
        "span.kind",
    )
    grouped = examples.groupBy(*examples.columns).count()
    rows = grouped.orderBy(xxhash64(*examples.columns)).limit(max_examples).collect()

    features = np.array([row.features for row in rows], np.intp).reshape(
        len(rows), len(FEATURES)
    )
    labels = np.array([row.personal for row in rows], bool)
    holdout = np.array([row.held_back for row in rows], bool)
    kinds = np.array([row.kind for row in rows], str)
    counts = np.array([row["count"] for row in rows], int)
    trees = booster.fit(features[~holdout], labels[~holdout], counts[~holdout])
    margins = boosting.predict_margins(trees, features)
    slope, intercept = boosting.fit_platt_scaling(
        margins[holdout], labels[holdout], counts[holdout]
    )
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: boosting.find_best_threshold(
            probabilities[mask], labels[mask], counts[mask], recall_weight
        )
        for kind in CANDIDATE_PATTERNS
        if labels[mask := holdout & (kinds == kind)].any()
    }
    return Redactor(trees, slope, intercept, thresholds)


def detect_pii(
    documents: DataFrame,
    redactor: Redactor,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add a column of the PII spans found in the full text, sorted by start offset.

    Each span has ``kind``, ``start``, ``end`` and ``score``. Offsets are in code points and ``end``
    is exclusive. Strict matches are always included, with score 1. A candidate is included if it
    meets its threshold and is not contained in another span. A null text has no spans.

    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. An existing ``spans_column`` is replaced; other columns pass through without being read.
    """
    spans_sql = let(
        "whole", _quote_identifier(text_column), _spans_sql("whole", redactor)
    )
    return documents.withColumn(spans_column, expr(spans_sql))


def redact(
    documents: DataFrame, redactor: Redactor, text_column: str = "text"
) -> DataFrame:
    """Replace the spans found by ``detect_pii`` with placeholders such as ``[EMAIL]``.

    All rows and other columns are preserved, and null texts remain null.
    """
    spans_column = unique_column_name(documents, "_spans")
    detected = detect_pii(documents, redactor, text_column, spans_column)
    redacted_sql = let(
        "whole", _quote_identifier(text_column), replace_spans("whole", spans_column)
    )
    return detected.withColumn(text_column, expr(redacted_sql)).drop(spans_column)


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _candidates_sql(text: str) -> str:
    return f"concat({', '.join(find_matches(text, *entry) for entry in CANDIDATE_PATTERNS.items())})"


def _spans_sql(text: str, redactor: Redactor) -> str:
    def add_sort_keys(spans: str, is_candidate: bool, score: str) -> str:
        sort_fields = (
            f"'start', span.start, 'shortness', -span.end, 'guessed', {is_candidate}"
        )
        other_fields = f"'doubt', 1 - {score}, 'kind', span.kind, 'end', span.end"
        return (
            f"transform({spans}, span -> named_struct({sort_fields}, {other_fields}))"
        )

    strict = ", ".join(
        add_sort_keys(
            f"filter({find_matches(text, kind, pattern)}, span -> {predicate})",
            False,
            "1D",
        )
        for kind, (pattern, predicate) in STRICT_PATTERNS.items()
    )
    threshold_checks = [
        f"span.kind = '{kind}' AND 1 - span.doubt >= {threshold!r}D"
        for kind, threshold in redactor.thresholds.items()
    ]
    scored = add_sort_keys(_candidates_sql(text), True, redactor.score_sql())
    selected = f"filter({scored}, span -> {' OR '.join(threshold_checks) or 'false'})"
    keep_condition = "NOT span.guessed OR span.end > coalesce(get(reach, n - 1), 0)"
    outermost = let(
        "reach",
        running_max_end("ranked"),
        f"filter(ranked, (span, n) -> {keep_condition})",
    )
    final_spans = let("ranked", f"sort_array(concat({strict}, {selected}))", outermost)
    output_fields = "'kind', span.kind, 'start', span.start, 'end', span.end"
    output_span = f"named_struct({output_fields}, 'score', 1 - span.doubt)"
    return f"IF({text} RLIKE r'{PREFILTER_PATTERN}', transform({final_spans}, span -> {output_span}), array())"
