"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost one aggregation.
2. Nodes that share an LSH bucket are candidates. Their signatures are compared one batch at a time, and a
   pair is pruned as soon as the posterior probability that it reaches the threshold is negligible.
   The remaining pairs are not emitted; they only group the nodes into candidate clusters.
3. Only texts in a candidate cluster are read again. Within each cluster, candidate pairs are verified on
   their full shingle sets, and the verified edges are merged into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.minhash import SKETCH_SCHEMA, ShingleSimilarity
from stratafit.llm.texts import make_blockwise_udf, text_or_empty, temp_column_name
from stratafit.llm.tiles import connect_within_groups
from stratafit.operators.joins import fits_broadcast, lookup_join
from stratafit.operators.marks import split_by_bloom_filter
from stratafit.storage.scratch import coalesce_side_table, materialize

SHINGLES_PER_BLOCK = 2**21
# Beyond this many blocks, counting a bucket's shingles is cheaper than comparing its members pairwise.
BLOCKS_PER_CROWD = 8


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters near-duplicate documents. Buckets are searched in blocks; `block_size` does not affect the result."""

    similarity: ShingleSimilarity = ShingleSimilarity()
    block_size: int = 512

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's integer id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

        Texts are never truncated. A text that is null or has no words has no shingles and matches nothing.
        Rows with a null id have no component and are kept. Rows that share an id form one node with all their
        edges, and each gets an output row. Other columns are ignored, and empty input returns an empty result.
        """
        texts = docs.select(
            F.col(id_col).cast("long").alias("node"),
            text_or_empty(text_col).alias("text"),
        )
        sketch_udf = make_blockwise_udf(
            docs.sparkSession, self.similarity.sketch, SKETCH_SCHEMA
        )
        sketches = materialize(
            texts.select("node", sketch_udf("text").alias("sketch")).select(
                "node", "sketch.*"
            )
        )
        valid_df = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
        nodes = _stored(
            valid_df.groupBy("digest", "signature").agg(
                F.expr("min(node) node"), F.expr("count(*) n")
            )
        )

        candidate_clusters = connect_within_groups(
            self._bucket_members(nodes, texts), self.similarity.pruning
        )
        components = connect_within_groups(
            self._neighbours(texts, candidate_clusters), self.similarity.verification
        )

        dupes = _stored(nodes.filter("n > 1").select("digest", "node", "n"))
        rows = lookup_join(
            sketches.selectExpr("node AS id", "n_shingles", "digest"),
            dupes,
            "digest",
            counts=dupes,
        )
        rows = rows.selectExpr(
            "id", "n_shingles", "if(id IS NULL, NULL, coalesce(node, id)) AS node"
        )
        component_id = F.coalesce("component", "node")
        return lookup_join(_stored(rows), components, "node").select(
            F.col("id").alias(id_col),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )

    def drop(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop near-duplicates, keeping the document with the smallest id in each component and all its columns.

        Rows with the same id and text are deduplicated. Rows with a null id or no words are kept.
        """
        key = temp_column_name()
        labels = self.components(docs, id_col, text_col).select(
            F.col(id_col).alias(key), "kept"
        )
        affected = _stored(
            labels.dropna().groupBy(key, "kept").count().filter("NOT kept OR count > 1")
        )
        row_id = F.col(id_col).cast("long")
        ids = affected.select(key)
        duplicate_ids = affected.filter("kept").select(key)
        candidates, rest = (
            (docs, docs.limit(0))
            if fits_broadcast(ids)
            else split_by_bloom_filter(docs, [row_id], ids)
        )
        unaffected = rest.union(candidates.join(ids, row_id == F.col(key), "left_anti"))
        if duplicate_ids.isEmpty():
            return unaffected
        duplicate_rows = candidates.join(
            duplicate_ids, row_id == F.col(key), "left_semi"
        )
        return unaffected.union(duplicate_rows.dropDuplicates([id_col, text_col]))

    def _bucket_members(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the signatures in each LSH bucket of two or more, deduplicating buckets with identical members."""
        n_bands, size = self.similarity.banding
        bands = nodes.selectExpr(
            "node",
            "xxhash64(digest) AS lot",
            "signature",
            f"explode(sequence(1, {n_bands})) band",
        )
        bucket_key = f"xxhash64(band, substring(signature, (band - 1) * {size} + 1, {size})) AS group"
        entries = bands.selectExpr(bucket_key, "lot")
        buckets = entries.groupBy("group").agg(
            F.expr("count(*) AS n"), F.expr("bit_xor(lot) AS members")
        )
        shared_buckets = _stored(
            buckets.filter("n > 1")
            .groupBy("members", "n")
            .agg(F.expr("min(group) AS group"))
        )
        members = lookup_join(
            entries,
            shared_buckets.select("group"),
            "group",
            "left_semi",
            counts=shared_buckets,
        )
        signatures = nodes.selectExpr("xxhash64(digest) AS lot", "node", "signature")
        skewed_buckets = shared_buckets.filter(
            f"n > {BLOCKS_PER_CROWD * self.block_size}"
        )
        if skewed_buckets.count():
            members = lookup_join(
                members,
                _stored(skewed_buckets.select("group", "n")),
                "group",
                counts=shared_buckets,
            )
            skewed_nodes = signatures.join(
                members.filter("n IS NOT NULL"), "lot", "left_semi"
            ).select("node")
            singletons = self._loners(_join_texts(texts, skewed_nodes, "left_semi"))
            members = (
                members.join(singletons, "lot", "left")
                .filter("n IS NULL OR n_own IS NULL")
                .select("group", "lot")
            )
        return members.join(signatures, "lot").withColumn(
            "load", F.lit(1 / self.block_size)
        )

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Find texts with too many unshared shingles (`n_own`) to reach the threshold with any other text.

        Pages that share a template and little else collide in very large buckets. This prunes them in
        linear time with no false negatives.
        """
        shingle_udf = make_blockwise_udf(
            texts.sparkSession,
            self.similarity.shingle_lists,
            "digest binary, shingles array<long>",
        )
        postings = texts.select(shingle_udf("text").alias("set")).selectExpr(
            "xxhash64(set.digest) AS lot",
            "size(set.shingles) AS size",
            "explode(set.shingles) AS shingle",
        )
        stats = postings.groupBy("shingle").agg(
            *map(F.expr, ("min(lot) lot", "max(lot) other", "max(size) size"))
        )
        unshared_counts = (
            stats.filter("lot = other")
            .groupBy("lot", "size")
            .agg(F.expr("count(*) AS n_own"))
        )
        return _stored(
            unshared_counts.filter(
                f"size - n_own < {self.similarity.threshold}BD * size"
            ).drop("size")
        )

    def _neighbours(self, texts: DataFrame, candidate_clusters: DataFrame) -> DataFrame:
        """Return the signatures and full shingle sets for the members of each candidate cluster."""
        members = candidate_clusters.selectExpr(
            "explode(array(node, component)) AS node", "component AS group"
        )
        member_texts = coalesce_side_table(
            _join_texts(texts, members.distinct(), "inner").distinct()
        )
        sketch_with_shingles = partial(self.similarity.sketch, with_shingles=True)
        sketch_udf = make_blockwise_udf(
            texts.sparkSession,
            sketch_with_shingles,
            f"{SKETCH_SCHEMA}, shingles binary",
        )
        return member_texts.select(
            "group", "node", sketch_udf("text").alias("sketch")
        ).selectExpr(
            *(
                "group",
                "node",
                "sketch.signature",
                "sketch.shingles",
                "xxhash64(sketch.digest) AS lot",
            ),
            f"greatest(1 / {self.block_size}, least(sketch.n_shingles / {SHINGLES_PER_BLOCK}, 1)) AS load",
        )


def _join_texts(texts: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Join `texts` to `nodes`. A Bloom filter avoids shuffling unmatched texts, even when `nodes` is large."""
    nodes = _stored(nodes)
    return split_by_bloom_filter(texts, ["node"], nodes.select("node"))[0].join(
        nodes, "node", how
    )


def _stored(side_table: DataFrame) -> DataFrame:
    return materialize(coalesce_side_table(side_table))
