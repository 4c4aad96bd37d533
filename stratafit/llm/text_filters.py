"""Five common text filtering rules, evaluated independently so that their overlap can be audited."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.texts import text_or_empty
from stratafit.operators.joins import lookup_join
from stratafit.storage.scratch import coalesce_side_table, materialize


@dataclass(frozen=True)
class TextFilters:
    """Flags texts for too few words (A), repetition (B), excess capitals (C), blocked symbols (D) or duplication (E).

    Words are split on ASCII whitespace and are case-sensitive. The capital ratio is the fraction of code
    points in A-Z. A duplicate has the same SHA-256 text digest as a row with a smaller id, whether or
    not that row passes the other rules.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"

    def judge(
        self,
        docs: DataFrame,
        keep: Sequence[str] = (),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each input row's id, the columns in `keep`, and a `fails` struct with one Boolean field per rule.

        Texts are never truncated, and null is treated as an empty string. Rows that share an id do not
        count as duplicates of each other, and a row with a null id is never flagged as a duplicate. A
        column named `fails` in `keep` is overwritten. Empty input produces empty output.
        """
        texts = docs.select(
            F.struct(id_col, *keep).alias("kept"),
            F.col(id_col).alias("id"),
            text_or_empty(text_col).alias("text"),
        )
        text, words = F.col("text"), F.col("words")
        n_capitals = F.regexp_count(text, F.lit("[A-Z]"))
        row_flags = texts.withColumn(
            "words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
        ).select(
            *("kept", "id", F.unhex(F.sha2(text, 256)).alias("digest")),
            (F.size(words) < self.min_words).alias("A"),
            (
                F.size(F.array_distinct(words)) * 100.0
                < F.size(words) * float(self.min_distinct_percent)
            ).alias("B"),
            (
                n_capitals * 100.0 > F.length(text) * float(self.max_capital_percent)
            ).alias("C"),
            F.array_contains(
                F.array(F.lit(False), *map(text.contains, self.symbols)), True
            ).alias("D"),
        )
        row_flags = materialize(row_flags)
        digest_groups = row_flags.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n")
        )
        duplicate_groups = materialize(
            coalesce_side_table(digest_groups.filter("n > 1"))
        )
        fails = F.struct(*"ABCD", F.expr("coalesce(id > first_id, false) AS E"))
        columns = {name: F.col("kept")[name] for name in (id_col, *keep)} | {
            "fails": fails
        }
        joined = lookup_join(
            row_flags, duplicate_groups.drop("n"), "digest", counts=duplicate_groups
        )
        return joined.select(*(column.alias(name) for name, column in columns.items()))
