"""Predefined jobs that apply the corpus operators to entire tables with default settings.

Each job takes a session and ``sf_dir``, the input table directory, and returns a compact report of
the operator's output, with digests and counts instead of texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quayside.llm.decontamination import flag_contaminated
from quayside.llm.embeddings import cluster_embeddings
from quayside.llm.frames import utf8
from quayside.llm.language import identify_languages, train_language_model
from quayside.llm.packing import chunk_documents, pack_chunks
from quayside.llm.pii import KINDS, detect_pii, train_redactor
from quayside.llm.pii_candidates import STRICT_PATTERNS
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.repeats import remove_duplicate_substrings
from quayside.llm.resharding import Layout, row_size
from quayside.llm.simhash import cluster_near_duplicates
from quayside.llm.tokens import Vocabulary
from quayside.sources.splits import repartition_if_small
from quayside.storage.folders import Folder, get_shared_folder

SHARDS = 8
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns, repartitioning across cores if the table is too small to split."""
    path = f"{sf_dir}/{name}.parquet"
    return repartition_if_small(
        spark.read.parquet(path).select(*columns), Folder(spark, path)
    )


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the default vocabulary from ``folder``, falling back to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, END_OF_DOCUMENT_ID, by_word=True)


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.95 and mark the first of each cluster as kept."""
    clusters = cluster_embeddings(
        read_table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize each document."""
    deduplicated = remove_duplicate_substrings(_texts(spark, sf_dir))
    n_bytes = octet_length(utf8("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string")) % 3
    with_holdout = documents.withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(with_holdout.filter(~col("held_out")))
    return identify_languages(with_holdout, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    flagged = flag_contaminated(_texts(spark, sf_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    clusters = cluster_near_duplicates(_texts(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the strict matches."""
    detected = detect_pii(
        _texts(spark, sf_dir), train_redactor(generate_synthetic_examples(spark))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detected.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_PATTERNS
        ),
        sha2(_format_spans(filter_spans(*STRICT_PATTERNS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def resharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the documents table as eight equal-sized shards and list their rows."""
    old_layout = Layout.of_table(spark, f"{sf_dir}/documents.parquet")
    new_layout = old_layout.rewrite(
        old_layout.plan(old_layout.even_capacities(SHARDS)), get_shared_folder(spark)
    )
    return new_layout.read().select(
        "doc_id",
        row_size("text").alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and report each chunk's sequence and offset."""
    chunks = chunk_documents(_texts(spark, sf_dir), load_word_vocabulary())
    with_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(with_checksums)


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", "doc_id", "text")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "spelled"
        )
        return struct(
            array_position(lit(KINDS), span["kind"]), span["start"], formatted
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["spelled"], ",")
