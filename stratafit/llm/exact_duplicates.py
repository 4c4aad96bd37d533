"""Exact deduplication using an extendible-hash index stored as Parquet files in a shared folder.

An insert first counts the distinct keys per bucket and splits the buckets that exceed their capacity.
Contiguous bucket ranges are then assigned to partitions. Each task scans its key range in order,
resolves hash collisions by chaining, and merges byte-identical texts. Only buckets that receive a
document are rewritten, so later crawls can be deduplicated against all earlier ones.

To limit skew, heavily duplicated texts are pre-aggregated before the shuffle and emitted once per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.llm.hash_directory import KEY_BITS, HashDirectory
from stratafit.llm.texts import limit_arrow_batch_size, text_or_empty
from stratafit.operators.joins import lookup_join
from stratafit.operators.marks import split_by_bloom_filter
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.storage.scratch import coalesce_side_table, materialize, materialized
from stratafit.storage.tables import OutputFolder

# Maximum bytes of its most frequent texts that a task buffers to merge with later batches.
MAX_BUFFER_BYTES = 2**22

_ENTRY_SCHEMA = "key long, text string, keep_id long, group_size long"
_ENTRY_COLUMNS = ("key", "text", "keep_id", "group_size")


def collapse_white_space(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(text_or_empty(text_col), r"\s(?:\s++|(?<! ))", " ")


@dataclass(frozen=True)
class ExtendibleHashIndex:
    """A persistent index of all texts inserted into a folder, compared after whitespace normalization.

    A bucket is split once it exceeds `bucket_capacity` keys. `hash_bits` is the key width and
    must stay constant for a given folder. Neither setting affects the results.
    """

    folder: OutputFolder
    bucket_capacity: int = 256
    hash_bits: int = KEY_BITS

    def directory(self) -> HashDirectory:
        """Load the hash directory as of the last committed insert."""
        table = self.folder.table("directory")
        if not table.exists():
            return HashDirectory.empty()
        slots = table.read().toArrow().sort_by("slot")
        return HashDirectory(
            *(slots[name].to_numpy() for name in HashDirectory._fields)
        )

    def entries(self) -> DataFrame:
        """Return each distinct `text` with its `key`, smallest id (`keep_id`) and row count (`group_size`)."""
        return self._entries(self.directory())

    def deliveries(self) -> list[str]:
        """Return the delivery names of committed inserts, in order. Unnamed inserts are omitted."""
        table = self.folder.table("directory")
        return (
            table.read().filter("slot = 0").first().deliveries if table.exists() else []
        )

    def find(
        self,
        docs: DataFrame,
        keep: Sequence[str] = (),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Look up each row's duplicate group without modifying the index. Returns the same columns as `insert`.

        A row whose text is not indexed is kept, with a null `keep_id` and a `group_size` of 0, even if
        it has duplicates in the input. Edge cases are handled as in `insert`. Bloom filters on both
        sides avoid shuffling texts whose key cannot match.
        """
        keyed_docs = self._keyed(docs, keep, id_col, text_col)
        entries = materialize(
            split_by_bloom_filter(self.entries(), ["key"], keyed_docs.select("key"))[0]
        )
        candidates, unmatched = split_by_bloom_filter(
            keyed_docs, ["key"], entries.select("key")
        )
        joined = lookup_join(candidates, entries, ["key", "text"]).unionByName(
            unmatched, allowMissingColumns=True
        )
        return _format_duplicate_groups(joined.fillna(0, ["group_size"]), keep, id_col)

    def insert(
        self,
        docs: DataFrame,
        keep: Sequence[str] = (),
        id_col: str = "doc_id",
        text_col: str = "text",
        delivery: str | None = None,
    ) -> DataFrame:
        """Index the rows and return each row's id, the `keep` columns, `keep_id`, `group_size` and `kept`.

        Duplicate groups span all inserts, and the smallest id in each is kept. Texts are compared in
        full regardless of length, with null treated as empty. Rows with the same id and text are each
        counted and get the same result. A row with a null id is kept only if all ids in its group are
        null. Output columns overwrite `keep` columns of the same name. Empty input gives empty output.
        Inserts are atomic: an interrupted insert leaves the index unchanged.

        `delivery` is an optional idempotency key: if the index has already recorded it, the rows are
        only looked up.
        """
        deliveries = self.deliveries()
        if delivery in deliveries:
            return self.find(docs, keep, id_col, text_col)
        if delivery is not None:
            deliveries.append(delivery)
        keyed_docs = self._keyed(docs, keep, id_col, text_col)
        doc_keys = materialize(keyed_docs.drop("text"))

        limit_arrow_batch_size(docs.sparkSession)
        new_entries = keyed_docs.select(
            "key", "text", F.col("row")[id_col].cast("long"), F.lit(1).cast("long")
        )
        written = self._store(
            new_entries.toDF(*_ENTRY_COLUMNS).mapInArrow(
                _preaggregate_batches, _ENTRY_SCHEMA
            ),
            doc_keys,
            deliveries,
        )

        # Texts were already compared during the merge, so join on the key alone. Only hash collisions also join on the text.
        collision_free = written.filter("chain_length = 1").select(
            "key", "keep_id", "group_size"
        )
        grouped = lookup_join(
            doc_keys,
            collision_free,
            "key",
            "inner",
            counts=collision_free.selectExpr("key", "group_size AS n"),
        )
        collisions = written.filter("chain_length > 1").select(*_ENTRY_COLUMNS)
        if not collisions.isEmpty():
            grouped = grouped.unionByName(
                lookup_join(
                    keyed_docs, materialize(collisions), ["key", "text"], "inner"
                ).drop("text")
            )
        return _format_duplicate_groups(grouped, keep, id_col)

    def _keyed(
        self, docs: DataFrame, keep: Sequence[str], id_col: str, text_col: str
    ) -> DataFrame:
        text = collapse_white_space(text_col)
        key = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(text), 64 - self.hash_bits),
            KEY_BITS - self.hash_bits,
        )
        return docs.select(
            F.struct(id_col, *keep).alias("row"), key.alias("key"), text.alias("text")
        )

    def _entries(self, directory: HashDirectory) -> DataFrame:
        table = self.folder.table("buckets")
        if not table.exists():
            return create_local_dataframe(self.folder.spark, [], _ENTRY_SCHEMA)
        active_writes = table.read().filter(
            F.col("write").isin(np.unique(directory.writes).tolist())
        )
        return (
            directory.attach(active_writes, latest=directory.writes)
            .filter("write = latest")
            .select(*_ENTRY_COLUMNS)
        )

    def _store(
        self, new_entries: DataFrame, new_keys: DataFrame, deliveries: list[str]
    ) -> DataFrame:
        """Rewrite the buckets that receive new entries, commit the directory, and return the written entries."""
        spark = self.folder.spark
        buckets = self.folder.table("buckets")
        directory = self.directory()
        existing_entries = self._entries(directory)
        n_partitions = get_shuffle_parallelism(spark)
        batch_no = buckets.last_batch_no + 1
        directory, key_counts = self._make_room(directory, new_keys, existing_entries)
        is_touched = key_counts[directory.buckets] > 0
        partition_ids = (
            (key_counts.cumsum() - key_counts)
            * n_partitions
            // max(key_counts.sum(), 1)
        )[directory.buckets]

        touched_entries = (
            directory.attach(existing_entries, is_touched=is_touched)
            .filter("is_touched")
            .drop("is_touched")
        )
        assigned = directory.attach(
            new_entries.unionByName(touched_entries),
            owner=partition_ids.astype(np.int32),
        )
        partitioned = (
            assigned.repartitionById(n_partitions, "owner")
            .select(*_ENTRY_COLUMNS)
            .sortWithinPartitions("key")
        )
        merged = partitioned.mapInArrow(
            _merge_sorted_batches, f"{_ENTRY_SCHEMA}, chain_length long"
        )
        buckets.add_batch(batch_no, merged.withColumn("write", F.lit(batch_no)))

        directory = directory._replace(
            writes=np.where(is_touched, batch_no, directory.writes)
        )
        slots = pa.table({"slot": np.arange(len(key_counts)), **directory._asdict()})
        # Store the delivery names in slot 0 so that a single write both commits and records a delivery.
        deliveries_col = F.when(
            F.col("slot") == 0, F.lit(deliveries).cast("array<string>")
        )
        self.folder.write(
            "directory",
            spark.createDataFrame(slots)
            .withColumn("deliveries", deliveries_col)
            .coalesce(1),
        )
        return buckets.read().filter(F.col("write") == batch_no)

    def _make_room(
        self, directory: HashDirectory, new_keys: DataFrame, existing_entries: DataFrame
    ) -> tuple[HashDirectory, np.ndarray]:
        """Split buckets until none overflows. Return the directory and the key counts of the buckets that receive keys."""
        keys = new_keys.selectExpr("key", "true AS is_new").union(
            existing_entries.selectExpr("key", "false")
        )
        with materialized(
            coalesce_side_table(
                keys.groupBy("key").agg(F.bool_or("is_new").alias("is_new"))
            )
        ) as distinct_keys:
            while True:
                by_bucket = directory.attach(
                    distinct_keys, bucket=directory.buckets
                ).groupBy("bucket")
                bucket_stats = by_bucket.agg(
                    F.count("*"), F.bool_or("is_new")
                ).toArrow()
                bucket_ids, n_keys, is_touched = (
                    column.to_numpy() for column in bucket_stats.columns
                )
                key_counts = np.zeros(2**directory.depth, np.int64)
                key_counts[bucket_ids] = n_keys * is_touched
                split_directory = directory.split(key_counts, self.bucket_capacity)
                if split_directory is None:
                    return directory, key_counts
                directory = split_directory


def merge_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return one entry per distinct text, sorted by key. Hash collisions are resolved by comparing the text bytes."""
    keys = entries["key"].to_numpy()
    texts = entries["text"]
    key_order = pending = np.argsort(keys, kind="stable")
    representatives = np.arange(len(keys))
    while len(pending):
        is_head = np.diff(keys[pending], prepend=-1) != 0
        heads = pending[is_head][is_head.cumsum() - 1][~is_head]
        pending = pending[~is_head]
        is_equal = pc.equal(texts.take(pending), texts.take(heads)).to_numpy(
            zero_copy_only=False
        )
        representatives[pending[is_equal]] = heads[is_equal]
        pending = pending[~is_equal]

    heads = key_order[representatives[key_order] == key_order]
    id_order = pc.array_sort_indices(entries["keep_id"]).to_numpy()
    min_id_ranks = np.full(len(keys), len(keys))
    group_sizes = np.zeros(len(keys), np.int64)
    np.minimum.at(min_id_ranks, representatives[id_order], np.arange(len(keys)))
    np.add.at(group_sizes, representatives, entries["group_size"].to_numpy())
    keep_ids = entries["keep_id"].take(id_order[min_id_ranks[heads]])
    return pa.record_batch(
        [keys[heads], texts.take(heads), keep_ids, group_sizes[heads]],
        list(_ENTRY_COLUMNS),
    )


def _format_duplicate_groups(
    grouped: DataFrame, keep: Sequence[str], id_col: str
) -> DataFrame:
    columns = {name: F.col("row")[name] for name in (id_col, *keep)}
    columns |= {name: F.col(name) for name in ("keep_id", "group_size")}
    columns["kept"] = F.col("row")[id_col].eqNullSafe(F.col("keep_id")) | (
        F.col("group_size") == 0
    )
    return grouped.select(*(column.alias(name) for name, column in columns.items()))


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        merged = merge_duplicates(
            pa.concat_batches([*buffer, _with_nullable_schema(batch)])
        )
        group_sizes = merged["group_size"].to_numpy()
        frequency_order = np.argsort(-group_sizes, kind="stable")
        fits_in_buffer = (
            pc.binary_length(merged["text"]).to_numpy()[frequency_order].cumsum()
            <= MAX_BUFFER_BYTES
        )
        should_buffer = fits_in_buffer & (group_sizes[frequency_order] > 1)
        buffer = [merged.take(frequency_order[should_buffer])]
        yield merged.take(frequency_order[~should_buffer])
    yield from buffer


def _merge_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates across key-sorted batches. Only entries with a batch's last key are buffered for the next batch."""

    def add_chain_length(entries: pa.RecordBatch) -> pa.RecordBatch:
        lengths = np.unique_counts(entries["key"].to_numpy()).counts
        return entries.append_column("chain_length", pa.array(lengths.repeat(lengths)))

    buffer = []
    for batch in filter(len, batches):
        merged = merge_duplicates(
            pa.concat_batches([*buffer, _with_nullable_schema(batch)])
        )
        keys = merged["key"].to_numpy()
        last_key_start = int(keys.searchsorted(keys[-1]))
        buffer = [merged.slice(last_key_start)]
        yield add_chain_length(merged.slice(0, last_key_start))
    yield from map(add_chain_length, buffer)


def _with_nullable_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(batch.columns, batch.schema.names)
