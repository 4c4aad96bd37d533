"""Input loaders for corpus jobs: Parquet tables, the tokenizer vocabulary and the pseudonymization key."""

from __future__ import annotations

import os
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession

from stratafit.llm.byte_pairs import BytePairCodec
from stratafit.session import ensure_parallelism
from stratafit.storage.files import child

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.stratafit.surrogates.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(child(data_dir, f"{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` with enough partitions to use all cores, even if the files have few row groups."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def load_codec(ranks_file: str = "") -> BytePairCodec:
    """Load the tokenizer from `ranks_file`, defaulting to the multilingual vocabulary in $TOKENIZER_DIR."""
    return BytePairCodec.from_file(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for PII surrogates, generating a random one if none is set.

    Anyone who has the key can test guesses of the original values.
    """
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        warnings.warn(
            f"Set {SURROGATE_KEY_SETTING} if other runs are to give the same surrogates.",
            stacklevel=2,
        )
        spark.conf.set(SURROGATE_KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY_SETTING).encode()
