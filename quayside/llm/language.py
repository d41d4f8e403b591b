"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The classifier is fitted on a bounded
sample: several trainers run FTRL on separate shards, and their states are averaged after each
epoch (McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron",
2010). A tenth of the sample is held out for temperature scaling. Inference takes a single pass
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from quayside.llm.characters import normalize_code_points
from quayside.llm.frames import (
    make_arrow_udf,
    prepare_workers,
    iter_rows,
    utf8,
    with_struct_fields,
)
from quayside.llm.ftrl import Ftrl, fit_temperature, softmax
from quayside.storage.checkpoints import checkpoint

UNDETERMINED = "und"
# Limit the size of the broadcast model. With many languages, the feature count is reduced.
MAX_LANGUAGES = 1024
MAX_WEIGHTS = 1 << 23
CALIBRATION_INTERVAL = 10
CALIBRATION_EXCERPTS = 8
EXCERPT_CHARACTERS = (12, 160)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    ``max_examples`` caps the sample of distinct texts used to fit the classifier. Each language
    gets an equal quota so that rare languages are not underrepresented.
    """

    longest_ngram: int = 4
    feature_bits: int = 18
    max_examples: int = 8_000
    trainers: int = 8
    epochs: int = 2
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class Vectorizer:
    """TF-IDF vectorizer over hashed character n-grams."""

    longest_ngram: int
    idf: np.ndarray

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct feature indices and their L2-normalized values."""
        features, counts = count_ngrams(
            text, self.longest_ngram, len(self.idf).bit_length() - 1
        )
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / np.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per feature and a column per language."""

    languages: list[str]
    vectorizer: Vectorizer
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = self.vectorizer(text)
        return values @ self.weights.take(features, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text).astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def count_ngrams(text: str, max_n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``bits``-bit character n-gram hashes of a text's words, with counts."""
    code_points = normalize_code_points(text, "LM")
    rolling = np.ones(len(code_points), np.uint32)
    hashes = []
    for offset in range(min(max_n, len(code_points))):
        rolling = (
            rolling[: len(code_points) - offset] ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        hashes.append(rolling >> np.uint32(32 - bits))
    return np.unique(np.concatenate(hashes), return_counts=True)


def train_language_model(
    labelled: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains a letter.

    If no rows qualify, the model has no languages. Duplicate rows all count towards document
    frequencies, but are deduplicated in the training sample.
    """
    prepare_workers(labelled.sparkSession)
    is_valid = col(label_column).isNotNull() & _has_letter(text_column)
    examples = labelled.filter(is_valid).select(
        col(label_column).cast("string").alias("label"), utf8(text_column).alias("text")
    )
    label_stats = examples.groupBy("label").agg(
        count("*").alias("rows"), approx_count_distinct("text", 0.1).alias("texts")
    )
    counts = label_stats.orderBy("label").limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return LanguageModel(
            [], Vectorizer(settings.longest_ngram, np.ones(2)), np.zeros((2, 0))
        )

    languages = [row.label for row in counts]
    bits = min(settings.feature_bits, (MAX_WEIGHTS // len(languages)).bit_length() - 1)
    frequencies = _document_frequencies(examples, settings.longest_ngram, bits)
    idf = 1 + np.log((1 + sum(row.rows for row in counts)) / (1 + frequencies))
    vectorizer = Vectorizer(settings.longest_ngram, idf.astype(np.float32))

    sample = _sample_examples(
        examples, {row.label: row.texts for row in counts}, settings
    )
    weights = _fit_weights(
        sample.filter(~col("held_back")), languages, vectorizer, settings
    )
    model = LanguageModel(languages, vectorizer, weights)
    return replace(model, temperature=_calibrate(sample.filter("held_back"), model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, based on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Rows are scored independently, so duplicates are preserved and empty input gives
    empty output. Existing ``lang_pred`` and ``score`` columns are replaced; other columns pass
    through without being read.
    """
    return with_struct_fields(
        documents, _prediction_column(documents.sparkSession, model, text_column)
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose ``identify_languages`` score is at least ``min_score``.

    Rows are returned unchanged, and ``min_score`` must be positive. A model with no languages
    cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(_has_letter(text_column))
    score = _prediction_column(documents.sparkSession, model, text_column)["score"]
    return documents.filter(score >= min_score)


def _has_letter(text_column: str) -> Column:
    return col(text_column).rlike(r"\p{L}")


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        spark,
        lambda text: broadcast_model.value.predict(text.decode(errors="replace")),
        "struct<lang_pred: string, score: double>",
    )
    return predict_udf(utf8(text_column))


def _document_frequencies(df: DataFrame, max_n: int, bits: int) -> np.ndarray:
    def count_partition(batches):
        doc_counts = np.zeros(1 << bits, np.int64)
        for (text,) in iter_rows(batches):
            doc_counts[count_ngrams(text.decode(errors="replace"), max_n, bits)[0]] += 1
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"place": features, "amount": doc_counts[features]})

    return _dense_sum(
        df.select("text").mapInArrow(count_partition, "place long, amount long"),
        1 << bits,
    )


def _dense_sum(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` into a dense array indexed by ``place``."""
    totals = entries.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    dense = np.zeros(size)
    dense[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    return dense


def _sample_examples(
    df: DataFrame, distinct_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample distinct examples and assign them to trainers in a partition-independent order."""
    quota = max(1, settings.max_examples // len(distinct_counts))
    fractions = map_from_arrays(
        lit(list(distinct_counts)),
        lit([1.25 * quota / n for n in distinct_counts.values()]),
    )
    text_hash = xxhash64("text")
    sampled = df.filter(
        shiftrightunsigned(text_hash, 11) / 2.0**53 < fractions[col("label")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(text_hash))
    ranked = sampled.withColumn("place", rank).filter(col("place") <= quota)
    ranked = ranked.withColumns(
        {
            "held_back": col("place") % CALIBRATION_INTERVAL == 0,
            "trainer": col("place") % settings.trainers,
        }
    )
    return checkpoint(
        ranked.repartition(settings.trainers, "trainer").sortWithinPartitions(
            "trainer", F.hash("text"), text_hash, "label"
        )
    )


def _augment_with_excerpts(
    encoded: bytes, seed: int, num_excerpts: int = 1
) -> Iterator[str]:
    """Yield short random excerpts, which are harder to classify, followed by the full text."""
    text = encoded.decode(errors="replace")
    rng = np.random.default_rng(seed)
    for length in np.exp(rng.uniform(*np.log(EXCERPT_CHARACTERS), num_excerpts)).astype(
        int
    ):
        if length < len(text):
            start = rng.integers(len(text) - length)
            yield text[start : start + length]
    yield text


def _fit_weights(
    sample: DataFrame,
    languages: list[str],
    vectorizer: Vectorizer,
    settings: LanguageSettings,
) -> np.ndarray:
    sc = sample.sparkSession.sparkContext
    learner = settings.learner
    examples = sample.select("trainer", "place", "label", "text")

    def run_epoch(state: np.ndarray) -> np.ndarray:
        broadcast_state = sc.broadcast((vectorizer, state))

        def train_partition(batches):
            vectorize, initial_state = broadcast_state.value
            for _, trainer_rows in groupby(iter_rows(batches), key=itemgetter(0)):
                local_state = initial_state.copy()
                for _, rank, label, text in trainer_rows:
                    for variant in _augment_with_excerpts(text, rank):
                        learner.learn(
                            local_state, *vectorize(variant), languages.index(label)
                        )
                delta = (local_state - initial_state).ravel()
                indices = np.flatnonzero(delta)
                yield pa.record_batch({"place": indices, "amount": delta[indices]})

        total_delta = _dense_sum(
            examples.mapInArrow(train_partition, "place long, amount float"), state.size
        )
        broadcast_state.unpersist()
        return state + (total_delta / settings.trainers).reshape(state.shape).astype(
            np.float32
        )

    averaged_state = np.zeros((2, len(vectorizer.idf), len(languages)), np.float32)
    for _ in range(settings.epochs):
        averaged_state = run_epoch(averaged_state)
    return learner.weights(averaged_state)


def _calibrate(sample: DataFrame, model: LanguageModel) -> float:
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def compute_logits(text: bytes, seed: int) -> list[list[float]]:
        variants = _augment_with_excerpts(text, seed, CALIBRATION_EXCERPTS)
        return [broadcast_model.value.logits(variant).tolist() for variant in variants]

    logits_udf = make_arrow_udf(
        sample.sparkSession, compute_logits, "array<array<double>>"
    )
    scored = sample.select(
        "label", explode(logits_udf("text", "place")).alias("logits")
    ).collect()
    broadcast_model.unpersist()
    logits = np.array([row.logits for row in scored]).reshape(
        len(scored), len(model.languages)
    )
    labels = np.array([model.languages.index(row.label) for row in scored], np.intp)
    return fit_temperature(logits, labels)
