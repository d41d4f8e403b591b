"""Pipeline that converts raw documents into training sequences.

Each stage takes a Spark session, the output of the previous stage, and ``sf_dir``, the directory
of the input tables. Every stage except the last preserves its input columns. Empty input produces
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.language import filter_by_language_score, train_language_model
from quayside.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from quayside.llm.pii import redact, train_redactor
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.queries import read_table, load_word_vocabulary
from quayside.llm.simhash import drop_near_duplicates
from quayside.storage.checkpoints import write_inside
from quayside.storage.folders import OwnedFolder, get_shared_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the document labels and drop texts that match no language.

    Null texts and texts without letters are dropped. A null label only excludes a row from training.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact(docs, train_redactor(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack token ids into padded sequences."""
    return assemble_sequences(
        pack_chunks(chunk_documents(docs, load_word_vocabulary()))
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed in the shared folder and deleted once the next completes.
    """
    docs = read_table(
        spark, sf_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    previous_folder = None
    for name, stage in STAGES:
        folder = OwnedFolder(get_shared_folder(spark), name)
        docs = write_inside(folder, stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
