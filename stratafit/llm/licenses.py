"""Detect license texts in documents using only built-in DataFrame functions.

Documents are split into half-overlapping windows of word shingles, and templates into sliding windows
at every offset. MinHash LSH on the windows retrieves candidate templates for each document. Candidates
are verified by exact containment: the fraction of a template's shingles found in the document.

Shingles absent from every template cannot match, so a size-bounded Bloom filter removes them from the
windows. Most windows then become small enough to prune, and a notice yields the same windows regardless of
its context, so each is hashed once. The query plan is the same for ten templates as for thousands.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.banding import LshBanding
from stratafit.llm.texts import text_or_empty
from stratafit.operators.joins import lookup_join
from stratafit.session import get_shuffle_parallelism
from stratafit.storage.scratch import coalesce_side_table, materialize

# The Bloom filter has one 64-bit word per template shingle, up to this cap. Beyond it, the false positive rate rises.
MAX_FILTER_WORDS = 2**16

_WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)"

# Suppress a match if another license has higher support, unless most of its distinguishing shingles are also present.
_SUPPORT = "2 * size({0}.held) - size({0}.wanted)"
_IS_DISPLACED = f"""exists(matches, rival -> rival.license <> match.license
    AND {_SUPPORT.format("rival")} > {_SUPPORT.format("match")}
    AND 2 * size(array_except(match.held, rival.wanted)) <= size(array_except(match.wanted, rival.wanted)))"""


@dataclass(frozen=True)
class LicenseScanner:
    """Matches a template when a document contains at least `min_containment` of its distinct shingles.

    Words are lowercased runs of letters and digits. A window is `2 * stride` shingles long. If a
    document contains `stride + 1` consecutive shingles of a template, or all of a shorter template,
    some window covers them all, and the LSH false negative probability is at most `miss_probability`.

    Many licenses share most of their text. A match is therefore dropped if a match for another
    license has higher support (matched minus missing shingles) and the document contains at most
    half of the shingles unique to the weaker template.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    stride: int = 4
    n_hashes: int = 128
    miss_probability: float = 1e-6

    def scan(
        self,
        docs: DataFrame,
        templates: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return one row per ID and detected `license`, with the highest `containment` among that license's templates.

        `templates` has the columns `license` and `text`; rows with a null or with fewer words than
        a shingle are ignored. Texts are scanned without truncation, and null or empty texts never
        match. Tied licenses are all reported. Each row is verified independently, and results are
        aggregated by ID, with null IDs forming one group. Other columns are ignored, and empty
        input returns no rows.
        """
        valid_templates = (
            templates.select("license", "text")
            .dropna()
            .filter(f"size({_WORDS}) >= {self.shingle_words}")
        )
        valid_templates = _stored(
            valid_templates.distinct().selectExpr(
                "xxhash64(license, text) AS template",
                "license",
                f"{self._shingles} AS run",
            )
        )
        texts = docs.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        candidate_docs = texts.selectExpr(
            "id", f"inline({self._windows(valid_templates)})"
        ).filter("size(windows) > 0")
        candidate_docs = materialize(
            candidate_docs.selectExpr("*", "xxhash64(shingles, windows) AS trace")
        )

        # Deduplicate by fingerprint (`trace`) so documents with the same shingles and windows are verified once.
        fingerprints = _stored(
            candidate_docs.groupBy("trace", "shingles", "windows").agg(
                F.expr("count(*) AS n")
            )
        )
        pairs = self._candidates(fingerprints, valid_templates).join(
            fingerprints.select("trace", "shingles"), "trace"
        )
        template_shingles = valid_templates.selectExpr(
            "template", "license", "array_distinct(run) AS wanted"
        )
        overlaps = lookup_join(
            pairs, template_shingles, "template", "inner"
        ).selectExpr("*", "array_intersect(wanted, shingles) held")
        matches = overlaps.filter(
            F.expr("size(held) / size(wanted)") >= self.min_containment
        ).groupBy("trace")
        match_lists = matches.agg(
            F.expr("collect_list(struct(license, held, wanted)) AS matches")
        )
        filtered_matches = match_lists.selectExpr(
            "trace", f"inline(filter(matches, match -> NOT {_IS_DISPLACED}))"
        )
        scores = _stored(
            filtered_matches.selectExpr(
                "trace", "license", "size(held) / size(wanted) AS containment"
            )
        )
        doc_matches = lookup_join(
            candidate_docs.select("id", "trace"),
            scores,
            "trace",
            "inner",
            counts=fingerprints,
        )
        return doc_matches.groupBy(F.col("id").alias(id_col), "license").agg(
            F.max("containment").alias("containment")
        )

    def banding(self, window_size: int) -> LshBanding:
        """Return the LSH banding for template windows of this many shingles. Shorter ones need less selective bands."""
        overlap = min(window_size, self.stride + 1)
        similarity = overlap / (2 * self.stride + window_size - overlap)
        return LshBanding.guaranteeing(similarity, self.miss_probability, self.n_hashes)

    def _candidates(self, fingerprints: DataFrame, templates: DataFrame) -> DataFrame:
        """Return the candidate (`trace`, `template`) pairs whose windows share an LSH band."""
        width = 2 * self.stride
        n_tasks = get_shuffle_parallelism(fingerprints.sparkSession)
        windows = f"transform(sequence(1, greatest(size(run) - {width} + 1, 1)), i -> slice(run, i, {width}))"
        size_cases = " ".join(
            f"WHEN {size} THEN {self._band_keys([self.banding(size)])}"
            for size in range(1, width + 1)
        )
        template_windows = templates.selectExpr(
            "template", f"explode({windows}) AS window"
        ).repartition(n_tasks, "window")
        band_keys = template_windows.selectExpr(
            "template", f"explode(CASE size(window) {size_cases} END) AS band"
        )
        index = _stored(
            band_keys.groupBy("band").agg(F.collect_set("template").alias("templates"))
        )

        bandings = {self.banding(size) for size in range(1, width + 1)}
        max_bandings = {
            max(other for other in bandings if other.band_size == banding.band_size)
            for banding in bandings
        }
        doc_windows = fingerprints.selectExpr("trace", "explode(windows) AS window")
        distinct_windows = materialize(
            doc_windows.groupBy("window")
            .agg(F.expr("count(*) AS n"))
            .repartition(n_tasks, "window")
        )
        probes = distinct_windows.selectExpr(
            "xxhash64(window) AS id",
            f"explode({self._band_keys(sorted(max_bandings))}) AS band",
        )
        collisions = lookup_join(probes, index, "band", "inner")
        hits = _stored(
            collisions.selectExpr("id", "explode(templates) AS template").distinct()
        )
        counts = distinct_windows.selectExpr("xxhash64(window) AS id", "n")
        candidates = lookup_join(
            doc_windows.selectExpr("trace", "xxhash64(window) AS id"),
            hits,
            "id",
            "inner",
            counts,
        )
        return _stored(candidates.select("trace", "template").distinct())

    @property
    def _shingles(self) -> str:
        words = ", ".join(
            f"get(words, at + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        return _let("words", _WORDS, f"transform({starts}, at -> xxhash64({words}))")

    def _windows(self, templates: DataFrame) -> str:
        """Build SQL for a one-element array of the text's Bloom-filtered `shingles` and `windows` (null if none pass).

        A window is kept if it has more than `stride` shingles, or any shingle of a template no longer than a window.
        """
        filters = {
            "known": _build_bloom_filter(templates),
            "short": _build_bloom_filter(
                templates.filter(f"size(run) <= {2 * self.stride}")
            ),
        }
        is_known, is_short = (
            partial(_might_contain, name, len(words)) for name, words in filters.items()
        )
        to_window_ids = f"i -> array(greatest(int(i DIV {self.stride}) - 1, 0), int(i DIV {self.stride}))"
        window_ids = f"array_distinct(flatten(transform(places, {to_window_ids})))"
        window = f"filter(slice(run, n * {self.stride} + 1, {2 * self.stride}), x -> {is_known('x')})"
        is_candidate = (
            f"size(window) > {self.stride} OR exists(window, x -> {is_short('x')})"
        )
        expr = f"""array(named_struct(
            'shingles', sort_array(array_distinct(transform(places, i -> run[i]))),
            'windows', filter(transform({window_ids}, n -> {window}), window -> {is_candidate})))"""
        expr = _let(
            "places",
            f"filter(sequence(0, size(run) - 1), i -> {is_known('run[i]')})",
            expr,
        )
        expr = _let(
            "run",
            self._shingles,
            f"if(exists(run, x -> {is_known('x')}), {expr}, NULL)",
        )
        for name, words in filters.items():
            expr = _let(name, f"from_json('{words}', 'array<long>')", expr)
        return expr

    def _band_keys(self, bandings: list[LshBanding]) -> str:
        n_hashes = max(n_bands * size for n_bands, size in bandings)
        signature = f"transform(sequence(1, {n_hashes}), seed -> array_min(transform(window, x -> xxhash64(x, seed))))"
        keys = (
            f"transform(sequence(0, {n_bands - 1}), b -> xxhash64(b, slice(signature, b * {size} + 1, {size})))"
            for n_bands, size in bandings
        )
        return _let("signature", signature, f"concat({', '.join(keys)})")


def _build_bloom_filter(templates: DataFrame) -> list[int]:
    """Build a blocked Bloom filter with a power-of-two word count. Each template shingle sets bits in one word."""
    shingles = templates.selectExpr("explode(run) AS x")
    words = [0] * min(2 ** (shingles.count() + 2**10).bit_length(), MAX_FILTER_WORDS)
    index_expr, shifts = _bloom_bit_positions("x", len(words))
    bitmask = " | ".join(f"shiftleft(1L, 63 - {shift})" for shift in shifts)
    for index, word in (
        shingles.groupBy(F.expr(index_expr)).agg(F.expr(f"bit_or({bitmask})")).collect()
    ):
        words[index] = word
    return words


def _might_contain(bloom_filter: str, n_words: int, shingle: str) -> str:
    """Build a SQL membership test, which may give false positives. The first bit check rejects most non-members."""
    index_expr, shifts = _bloom_bit_positions(shingle, n_words)
    return " AND ".join(
        f"shiftleft({bloom_filter}[{index_expr}], {shift}) < 0" for shift in shifts
    )


def _bloom_bit_positions(shingle: str, n_words: int) -> tuple[str, list[str]]:
    """Build SQL for a shingle's filter word index and its three bit offsets from the most significant bit."""
    parts = (shingle, f"shiftright({shingle}, 6)", f"shiftright({shingle}, 12)")
    return f"int(shiftrightunsigned({shingle}, {65 - n_words.bit_length()}))", [
        f"int({part} & 63)" for part in parts
    ]


def _stored(side_table: DataFrame) -> DataFrame:
    return materialize(coalesce_side_table(side_table))


def _let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once as `name` in `body`. Spark would inline a column into lambdas, recomputing per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
