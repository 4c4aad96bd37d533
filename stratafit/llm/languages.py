"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, estimated from all labelled documents. A text
is split into spans of a few words, each assumed to be in one language. Expectation-maximisation (EM)
estimates the language proportions, and a language is selected for a document only if it improves the
likelihood by more than a penalty. A uniform background component accounts for unknown languages.

Compare Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import counts_to_offsets, concat_ranges
from stratafit.llm.arrays import (
    sliding_byte_windows,
    random_odd_multipliers,
    pack_lists,
    pack_struct,
)
from stratafit.llm.texts import (
    SPACE_BYTE,
    NOT_LETTERS,
    iter_blocks,
    make_blockwise_udf,
    fold_unicode,
    limit_arrow_batch_size,
    to_normalized_bytes,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_BYTES = (2, 4)
BUCKET_BITS = 16
SPAN_BYTES = 32
UNIFORM_SMOOTHING_WEIGHT = 0.02
EM_STEPS = 10

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageMixture:
    """Mixture model storing each language's log probability per n-gram bucket, relative to a uniform distribution.

    Each additional language selected for a document costs `penalty` times the log of the document's n-gram count.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray
    penalty: float = 4.0

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> LanguageMixture:
        """Fit n-gram distributions on all labelled rows that contain letters, including duplicates.

        Counts are aggregated map-side, so a dominant language does not skew the shuffle. The model has
        a fixed size per language. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
        """
        limit_arrow_batch_size(docs.sparkSession)
        labelled = docs.select(
            F.col(lang_col).cast("string").alias("lang"),
            text_or_empty(text_col).alias("text"),
        )
        partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
            _count_ngrams, "lang string, bucket long, n long"
        )
        counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        profiles = counts.groupBy("lang").agg(
            F.collect_list(F.struct("bucket", "n")).alias("counts")
        )
        profile_table = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(profile_table) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages.")
        frequencies = np.zeros((len(profile_table), 2**BUCKET_BITS), np.float32)
        for row, profile in zip(frequencies, profile_table["counts"]):
            buckets, n = (field.to_numpy() for field in profile.values.flatten())
            row[buckets] = n / n.sum()
        ratios = (
            UNIFORM_SMOOTHING_WEIGHT
            + (1 - UNIFORM_SMOOTHING_WEIGHT) * frequencies * 2**BUCKET_BITS
        )
        return cls(tuple(profile_table["lang"].to_pylist()), np.log(ratios))

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, `score` and `mixture`, overwriting existing columns with those names.

        `mixture` lists the selected languages by descending share, with `und` for text in an unknown
        language. `lang_pred` is the known language with the largest share, with ties broken by name,
        and `score` is that share. Null texts and texts without letters get `und`, score 0 and an empty
        mixture, as do all texts if the model has no languages. Each row is scored independently on its full text.
        """
        return with_struct_fields(
            docs,
            make_blockwise_udf(docs.sparkSession, self._identify, _RESULT_SCHEMA)(
                text_or_empty(text_col)
            ),
        )

    def keep_identified(
        self,
        docs: DataFrame,
        wanted: Collection[str] | None = None,
        min_share: float = 0.4,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows whose predicted language is in `wanted` (default: any known) with at least `min_share`.

        Null texts and texts without letters are dropped. If the model has no languages, all other rows are kept.
        """
        if not self.languages:
            return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
        pred_col = temp_column_name()
        predictions = docs.withColumn(
            pred_col,
            make_blockwise_udf(docs.sparkSession, self._identify, _RESULT_SCHEMA)(
                text_or_empty(text_col)
            ),
        )
        is_allowed = F.col(pred_col)["lang_pred"].isin(
            *(self.languages if wanted is None else wanted)
        )
        return predictions.filter(
            is_allowed & (F.col(pred_col)["score"] >= min_share)
        ).drop(pred_col)

    def save(self, folder: OutputFolder) -> None:
        """Write the `languages` table, with one row per language."""
        rows = zip(self.languages, self.log_ratios)
        folder.write(
            "languages",
            create_local_dataframe(
                folder.spark, rows, "lang string, log_ratios array<float>"
            ),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> LanguageMixture:
        """Load a saved model, using the default penalty."""
        table = folder.read("languages").toArrow().sort_by("lang")
        log_ratios = pc.list_flatten(table["log_ratios"]).to_numpy()
        return cls(
            tuple(table["lang"].to_pylist()), log_ratios.reshape(-1, 2**BUCKET_BITS)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        shares = np.zeros((len(texts), len(labels)))
        best_idx = np.full(len(texts), len(self.languages))
        if is_scorable.any():
            selected, unrestricted = self._infer(texts.filter(is_scorable))
            shares[is_scorable] = selected.T
            best_idx[is_scorable] = np.where(
                selected[:-1].any(axis=0), selected[:-1], unrestricted[:-1]
            ).argmax(axis=0)
        text_idx, lang_idx = np.nonzero(shares)
        lang_idx = lang_idx[np.lexsort((-shares[text_idx, lang_idx], text_idx))]
        components = pack_struct(
            lang=labels.take(lang_idx), share=shares[text_idx, lang_idx]
        )
        return pack_struct(
            lang_pred=labels.take(best_idx),
            score=shares[np.arange(len(texts)), best_idx],
            mixture=pack_lists(
                components, counts_to_offsets(np.count_nonzero(shares, axis=1))
            ),
        )

    def _infer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (component, text) mixture proportions, fitted on the selected components and on all components."""
        likelihoods, n_spans, n_ngrams = self._span_likelihoods(texts)
        unrestricted, _ = _run_em(
            likelihoods, n_spans, np.ones((len(likelihoods), len(texts))), EM_STEPS
        )
        ranking = np.argsort(-unrestricted, axis=0, kind="stable")
        selected = np.zeros_like(unrestricted)
        best_scores = np.full(len(texts), -np.inf)
        active = np.arange(len(texts))
        span_offsets = counts_to_offsets(n_spans)
        for k in range(1, len(likelihoods) + 1):
            top_k = ranking[:k, active]
            counts = n_spans[active]
            restricted = likelihoods[
                np.repeat(top_k, counts, axis=1),
                concat_ranges(counts, span_offsets[active]),
            ]
            shares, scores = _run_em(
                restricted,
                counts,
                unrestricted[top_k, active],
                EM_STEPS if k > 1 else 0,
            )
            scores -= self.penalty * k * np.log(n_ngrams[active])
            is_better = scores > best_scores[active]
            active = active[is_better]
            if not len(active):
                break
            selected[top_k[:, is_better], active], best_scores[active] = (
                shares[:, is_better],
                scores[is_better],
            )
        return selected, unrestricted

    def _span_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return span likelihoods per component, scaled to at most 1, and each text's span and n-gram counts."""
        ngrams, bounds = _hash_ngrams(texts)
        n_spans = np.maximum(np.diff(bounds) // SPAN_BYTES, 1)
        starts = np.repeat(bounds[:-1], n_spans) + SPAN_BYTES * concat_ranges(n_spans)
        log_probs = np.zeros((len(self.languages) + 1, len(starts)))
        for row, log_ratios in zip(log_probs, self.log_ratios):
            row[:] = np.add.reduceat(
                sum(log_ratios.take(buckets) for buckets in ngrams), starts
            )
        return (
            np.exp(np.maximum(log_probs - log_probs.max(axis=0), -200)),
            n_spans,
            len(ngrams) * np.diff(bounds),
        )


def _run_em(
    likelihoods: np.ndarray,
    n_spans: np.ndarray,
    initial_shares: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM for all texts at once and return their mixture proportions and log likelihoods."""
    span_offsets = counts_to_offsets(n_spans)[:-1]
    shares = initial_shares / initial_shares.sum(axis=0)
    for _ in range(n_steps):
        joint = likelihoods * np.repeat(shares, n_spans, axis=1)
        joint /= joint.sum(axis=0)
        shares = np.clip(
            np.add.reduceat(joint, span_offsets, axis=1) / n_spans, 1e-100, 1
        )
    marginal = (likelihoods * np.repeat(shares, n_spans, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), span_offsets)


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash buckets of the n-grams starting in or just before a word, one array per n, and per-text offsets."""
    data, bounds = to_normalized_bytes(
        fold_unicode(texts), NOT_LETTERS, margin=max(NGRAM_BYTES) - 1
    )
    in_word = data != SPACE_BYTE
    starts = np.flatnonzero(in_word[:-1] | in_word[1:])
    windows = sliding_byte_windows(data, "<u4").take(starts)
    multipliers = random_odd_multipliers(2, len(NGRAM_BYTES)).astype(np.uint32)
    hashed = [
        (windows & np.uint32(256**n - 1)) * multiplier
        for n, multiplier in zip(NGRAM_BYTES, multipliers)
    ]
    return [
        (hashes >> (32 - BUCKET_BITS)).astype(np.intp) for hashes in hashed
    ], np.searchsorted(starts, bounds)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = totals.setdefault(lang, np.zeros(2**BUCKET_BITS, np.int64))
            for texts in iter_blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for buckets in _hash_ngrams(texts)[0]:
                    counts += np.bincount(buckets, minlength=len(counts))
            if len(totals) > MAX_LANGUAGES:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        lang, counts = totals.popitem()
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )
