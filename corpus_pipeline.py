"""Corpus preprocessing pipeline: language ID, deduplication, decontamination, pseudonymization and tokenization.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage accepts an
empty DataFrame and processes texts in full, without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.llm.contamination import Decontaminator
from stratafit.llm.inputs import (
    load_codec,
    read_corpus_table,
    read_documents,
    get_surrogate_key,
)
from stratafit.llm.languages import LanguageMixture
from stratafit.llm.minhash import ShingleSimilarity
from stratafit.llm.near_duplicates import NearDuplicateDetector
from stratafit.llm.surrogates import replace_entities
from stratafit.llm.texts import temp_column_name
from stratafit.storage.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop texts in which no known language reaches 40%.

    Texts are classified in full; those that are null, empty or contain no letters are dropped. Rows with
    a null `lang` are excluded from training but still classified. Duplicate rows are kept or dropped together.
    """
    return LanguageMixture.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents with 5-word shingle similarity of at least 0.8 and keep the smallest id per cluster.

    Texts are compared in full. Duplicate rows are reduced to one.
    Rows with no words or a null id never match another row.
    """
    return NearDuplicateDetector(
        ShingleSimilarity(threshold=0.8, shingle_words=5)
    ).drop(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item from `sf_dir`, with no minimum item length.

    Texts are searched in full. Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return Decontaminator().drop(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the affected texts.

    Texts are searched in full. No rows are dropped, and null and empty texts are unchanged.
    """
    entity_types_col = temp_column_name()
    pseudonymized_df = replace_entities(
        docs, get_surrogate_key(spark), output_col=entity_types_col
    )
    n_chars = F.when(F.size(entity_types_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).drop(entity_types_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text in full and return its document id, language, source, token count and token ids.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    encoded_df = load_codec().encode(docs)
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
