"""Pseudonymisation of personal data with keyed surrogates that are consistent across a corpus.

The detector scans the corpus once and stores only its findings, keyed by text digest. Names that are
explicitly introduced in any text are then joined with the capitalised word pairs of all other texts.

A format-preserving surrogate is generated for each distinct entity. Candidates are checked against
each other and against all real entities in the corpus, and regenerated on collision. Each entity
therefore has one surrogate regardless of location or formatting, and no two entities share one. Only
documents that mention an entity are shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stratafit.llm.entities import FINDINGS_TYPE, detect, replace_spans
from stratafit.llm.look_alikes import draw, match_format, match_name_case
from stratafit.llm.names import FAMILY, WORD
from stratafit.llm.texts import make_blockwise_udf, text_or_empty, temp_column_name
from stratafit.operators.joins import lookup_join
from stratafit.operators.marks import split_by_bloom_filter
from stratafit.storage.scratch import coalesce_side_table, materialize

SEARCH_BLOCK_BYTES = 2**23

# Splits a family name into stem and gendered suffix. The suffix is not part of the entity, so it is preserved.
_STEM_AND_ENDING = r"^(.{2,}?)((?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|[oe]va?|sk[ia]|(?<=...)[aoаяα])?)$"


def replace_entities(
    docs: DataFrame, key: bytes, text_col: str = "text", output_col: str = "replaced"
) -> DataFrame:
    """Replace the entities in each text with surrogates, and list their kinds in text order in `output_col`.

    Surrogates preserve the type, script, separators, case and check digits of the original, and the
    gender of names. They are deterministic for a given key and corpus. Texts are scanned without
    truncation, and those without entities, including null and empty ones, are unchanged. An existing
    `output_col` is overwritten, and all other columns are passed through. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    text = text_or_empty(text_col)
    digest_col = temp_column_name()
    edits_col = temp_column_name()
    # The short hash is cheap to recompute for every text, and the long hash guards against collisions.
    digest = F.struct(
        F.xxhash64(text).alias("short"), F.unhex(F.sha2(text, 256)).alias("long")
    )
    detect_udf = make_blockwise_udf(
        docs.sparkSession, detect, from_arrow_type(FINDINGS_TYPE), SEARCH_BLOCK_BYTES
    )
    detected = docs.select(F.col(text_col), detect_udf(text).alias(edits_col)).where(
        F.col(edits_col).isNotNull()
    )
    findings = materialize(detected.select(digest.alias("text"), f"{edits_col}.*"))

    spans = findings.select("text", F.inline("mentions"))
    entities = materialize(
        coalesce_side_table(
            spans.unionByName(
                _resolve_name_roles(findings), allowMissingColumns=True
            ).distinct()
        )
    )
    assigned = lookup_join(
        entities, assign_surrogates(entities, key), ["kind", "value"]
    )
    edit = F.struct(
        "start",
        "end",
        "kind",
        "word",
        F.concat_ws("", "surrogate", "ending").alias("surrogate"),
    )
    edits_by_text = assigned.groupBy(F.col("text").alias(digest_col)).agg(
        F.collect_list(edit).alias(edits_col)
    )
    edits_by_text = materialize(coalesce_side_table(edits_by_text))

    candidate_docs, unmatched_docs = split_by_bloom_filter(
        docs,
        [F.xxhash64(text)],
        edits_by_text.select(F.col(digest_col)["short"].alias("short")),
    )
    digest_counts = findings.groupBy(F.col("text").alias(digest_col)).agg(
        F.count("*").alias("n")
    )
    joined = lookup_join(
        candidate_docs.withColumn(digest_col, digest),
        edits_by_text,
        digest_col,
        counts=digest_counts,
    )
    rewrite_udf = F.arrow_udf(
        _rewrite_texts, "text string, kinds array<string>"
    ).asNondeterministic()
    rewritten = joined.withColumn(edits_col, rewrite_udf(text, edits_col)).withColumns(
        {
            text_col: F.coalesce(F.col(edits_col)["text"], text_col),
            output_col: F.col(edits_col)["kinds"],
        }
    )
    return unmatched_docs.withColumn(
        output_col, F.array().cast("array<string>")
    ).unionByName(rewritten.drop(digest_col, edits_col))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that differs from all other surrogates and real values of that kind.

    For names, `role` selects the type of name to generate. On a collision, the entity with the smallest
    value keeps the surrogate and the others retry.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, roles: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        requests = zip(
            *(column.to_pylist() for column in (kinds, values, roles, attempts))
        )
        return pa.array([draw(key, *request) for request in requests], pa.string())

    pending = originals = materialize(
        coalesce_side_table(
            entities.groupBy("kind", "value").agg(F.max("role").alias("role"))
        )
    )
    reserved = originals.selectExpr("kind", "value AS surrogate")
    assignments = []
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", generate_candidates("kind", "value", "role", F.lit(attempt))
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        # A reserved surrogate has a row with a null value, which sorts first and so outranks every candidate.
        ranked = by_surrogate.agg(
            F.expr("sort_array(collect_list(struct(value, role))) AS claimants")
        )
        ranked = ranked.selectExpr(
            "kind", "surrogate", "posexplode(claimants) AS (place, claim)"
        )
        ranked = materialize(
            coalesce_side_table(
                ranked.select("kind", "surrogate", "place", "claim.*").dropna(
                    subset="value"
                )
            )
        )
        assignments.append(
            ranked.where("place = 0").select("kind", "value", "surrogate")
        )
        pending = ranked.where("place > 0").select(originals.columns)
        reserved = reserved.union(assignments[-1].drop("value"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _resolve_name_roles(findings: DataFrame) -> DataFrame:
    """Return the name words in each text, assigning each word its best-supported role across the corpus."""
    name_parts = findings.select("text", F.inline("parts"))
    known_names = materialize(
        coalesce_side_table(findings.select(F.inline("announced")).distinct())
    )
    matched_pairs = lookup_join(
        findings.selectExpr("text", "explode(pairs) AS pair"),
        known_names,
        "pair",
        "inner",
    )
    words = name_parts.select("text", "word").union(
        matched_pairs.selectExpr("text", "explode(words)")
    )

    role_counts = name_parts.groupBy("word", "role", "evidence").count()
    roles = role_counts.groupBy("word").agg(
        F.expr("max(struct(evidence, count, role)).role AS role")
    )
    suffix = F.when(
        F.col("role") == FAMILY, F.regexp_extract("word", _STEM_AND_ENDING, 2)
    ).otherwise("")
    lexicon = roles.withColumn("ending", suffix).selectExpr(
        "*", "'name' AS kind", "left(word, length(word) - length(ending)) AS value"
    )
    return lookup_join(words, materialize(coalesce_side_table(lexicon)), "word")


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rows = zip(texts, edits.to_pylist())
    rewritten = [
        _apply_edits(text.as_py(), row_edits) if row_edits else (None, [])
        for text, row_edits in rows
    ]
    return pa.array(
        rewritten, pa.struct({"text": pa.string(), "kinds": pa.list_(pa.string())})
    )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[str]]:
    """Replace the entity spans, and every capitalised occurrence of a name word outside those spans."""
    name_surrogates = {
        edit["word"]: edit["surrogate"] for edit in edits if edit["word"]
    }
    span_edits = sorted(
        (edit["start"], edit["end"], edit["surrogate"], edit["kind"])
        for edit in edits
        if not edit["word"]
    )
    spans = [
        (start, end, match_format(text[start:end], surrogate), kind)
        for start, end, surrogate, kind in span_edits
    ]
    masked_text = (
        replace_spans(
            text, [(start, end, "\0" * (end - start)) for start, end, *_ in spans]
        )
        if name_surrogates
        else ""
    )
    name_matches = (
        word
        for word in WORD.finditer(masked_text)
        if word[0].lower() in name_surrogates
    )
    spans = sorted(
        [
            *spans,
            *(
                (
                    *word.span(),
                    match_name_case(word[0], name_surrogates[word[0].lower()]),
                    "name",
                )
                for word in name_matches
            ),
        ]
    )
    return replace_spans(text, [span[:3] for span in spans]), [
        kind for *_, kind in spans
    ]
