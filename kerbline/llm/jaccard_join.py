"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by the
64-bit hashes of its distinct `shingle_words`-word shingles. Shorter texts yield a single shingle.

The join itself is implemented in `metric_join`. Pivots cannot separate unrelated texts, which are
all at distance 1 from each other, so three lossless steps build the initial regions:

1. Exact deduplication: identical sets are collapsed into one node.
2. Pruning: a set is dropped if too many of its shingles appear in no other set.
3. Prefix filtering: matching sets share one of their rarest shingles (Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008). Sets that share such a shingle are
   assigned to the region of the smallest one.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kerbline.llm.chunks import with_text_columns
from kerbline.llm.columns import temp_column_name
from kerbline.llm.metric_join import MAX_LEAF_SETS, all_links, spanning_links
from kerbline.llm.words import split_words
from kerbline.operators.graphs import connected_components
from kerbline.operators.joins import join_lookup, join_skewed
from kerbline.storage.scratch import checkpoint_to_parquet, staged

# Extra percentage of each set to sample, beyond the share that a matching set could be missing.
SAMPLE_MARGIN = 5


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents where 100 * intersection >= `percent` * union.

    Null texts and texts without words have an empty set and never match. Every row counts as a
    document, even if its `doc_id` is null or duplicated. Empty input yields empty output. `docs` is
    read twice and must be deterministic. `leaf_sets` affects performance only, not the result.
    Texts are compared in full, and only the `doc_id` and `text` columns are read.
    """

    percent: int = 80
    shingle_words: int = 5
    leaf_sets: int = MAX_LEAF_SETS

    def __post_init__(self) -> None:
        if not SAMPLE_MARGIN <= self.percent <= 100:
            raise ValueError(f"percent must be from {SAMPLE_MARGIN} to 100")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's min id)."""
        return self._grouped(docs).select(
            "row.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "row")["doc_id"].alias("component_id"),
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the lowest id in each group (nulls last)."""
        key = temp_column_name()
        grouped = self._grouped(docs).where(col("first").isNotNull())
        is_canonical = (col("row") == col("first")).alias("stays")
        dup_keys = grouped.groupBy(col("row").alias(key), is_canonical).count()
        dup_keys = checkpoint_to_parquet(
            dup_keys.where(~col("stays") | (col("count") > 1))
        )
        keyed = docs.withColumn(key, _row_key())
        tied_rows = join_lookup(
            keyed, dup_keys.where("stays").select(key), [key], "left_semi"
        )
        unique_rows = join_lookup(keyed, dup_keys.select(key), [key], "left_anti")
        return unique_rows.unionByName(tied_rows.dropDuplicates([key])).drop(key)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `doc_id` and `class_id`, and all matching pairs of classes.

        A class contains the documents with identical sets and is identified by their minimum id.
        Each pair has `class_a`, `class_b` and `similarity`. Unlike `groups`, the output grows with
        the number of matching pairs.
        """
        rows, links = self._join(docs, all_links)
        classes = rows.groupBy("node").agg(F.min("row.doc_id").alias("class_id"))
        class_links = links.join(classes.toDF("a", "id_a"), "a").join(
            classes.toDF("b", "id_b"), "b"
        )
        pair = least("id_a", "id_b").alias("class_a"), greatest("id_a", "id_b").alias(
            "class_b"
        )
        membership = join_skewed(rows, classes, ["node"], "inner").select(
            "row.doc_id", "class_id"
        )
        return membership, class_links.select(*pair, "similarity")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each `row`, its set `size` and its group's `first` row (null for singletons)."""
        rows, links = self._join(docs, spanning_links)
        labelled = checkpoint_to_parquet(
            join_skewed(rows, connected_components(links), ["node"], "left").select(
                "row", "size", coalesce("component", "node").alias("component")
            )
        )
        groups = labelled.groupBy("component").agg(
            F.min("row").alias("first"), _count()
        )
        return join_skewed(
            labelled, groups.where(col("count") > 1), ["component"], "left"
        )

    def _join(
        self, docs: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return each `row` with its `size` and `node`, and the node links found by `join_fn`."""
        texts = docs.select(_row_key().alias("row"), "text")
        schema = "size bigint, digest binary, sample array<bigint>"
        sketched = with_text_columns(texts, schema, self._sketches).drop("text")
        with staged(
            sketched.withColumn("serial", monotonically_increasing_id())
        ) as sketches:
            rows = checkpoint_to_parquet(_with_node_ids(sketches))
            candidates = checkpoint_to_parquet(self._hopeful(sketches, rows))

        candidate_texts = join_lookup(
            texts, candidates, ["row"], "inner"
        ).dropDuplicates(["node"])
        shingled = with_text_columns(
            candidate_texts,
            "shingles array<bigint>",
            lambda chunk: {"shingles": self._sets(chunk)},
        )
        with (
            staged(shingled.select("node", "shingles")) as full_sets,
            staged(self._shared_parts(full_sets)) as sets,
        ):
            members = checkpoint_to_parquet(self._first_regions(sets))
            return rows, checkpoint_to_parquet(
                join_fn(members, sets, self.percent, self.leaf_sets)
            )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.windows(self.shingle_words)[0].view(np.int64)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_runs = (
            np.sort(hashes[start : start + n]) for start, n in zip(words.starts, counts)
        )
        return [np.append(run[:1], run[1:][run[1:] != run[:-1]]) for run in sorted_runs]

    def _sketches(self, texts: pa.Array) -> dict[str, list]:
        sets = self._sets(texts)
        sample_percent = 100 - self.percent + SAMPLE_MARGIN
        return {
            "size": [len(hashes) for hashes in sets],
            "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
            "sample": [
                hashes[: -(-sample_percent * len(hashes) // 100)] for hashes in sets
            ],
        }

    def _hopeful(self, sketches: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the candidate nodes left after pruning on samples of each set's lowest hashes.

        Given two matching sets, take the one whose sample ends at the lower hash. Any hash in that
        sample that occurs in the other set is also in the other sample, and this overlap is at
        least `SAMPLE_MARGIN` percent of either set. Most of a corpus can therefore be pruned by
        shuffling only a quarter of its shingles at the default threshold.
        """
        is_node = col("serial") == col("node")
        unshared_counts = (
            join_lookup(
                sketches, rows.where(~is_node).select("serial"), ["serial"], "left_anti"
            )
            .select("serial", explode("sample").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("serial").alias("node"), _count())
            .where(col("count") == 1)
            .groupBy("node")
            .count()
        )
        num_shared = col("sampled") - coalesce("count", lit(0))
        return (
            rows.where(is_node & (col("size") > 0))
            .join(unshared_counts, "node", "left")
            .where(100 * num_shared >= SAMPLE_MARGIN * col("size"))
            .select("row", "node")
        )

    def _shared_parts(self, sets: DataFrame) -> DataFrame:
        """Return each set's shared `elements`, rarest first, dropping sets with too few to match."""
        size = F.size("shingles").cast("bigint").alias("size")
        postings = sets.select("node", size, explode("shingles").alias("shingle"))
        shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        return (
            join_skewed(postings, shared_shingles, ["shingle"], "inner")
            .groupBy("node", "size")
            .agg(rarest_first.alias("elements"))
            .where(F.size("elements") >= self._least_overlap())
        )

    def _first_regions(self, sets: DataFrame) -> DataFrame:
        """Assign sets to initial regions so that every matching pair shares at least one.

        A shingle's `reach` is the number of elements from its position onward. It is an upper bound
        on the overlap of two sets for which it is the rarest common shingle.
        """
        num_shared = F.size("elements").cast("bigint")
        prefix = transform(
            F.slice(
                "elements", 1, (num_shared - self._least_overlap() + 1).cast("int")
            ),
            lambda shingle, i: struct(
                shingle.alias("shingle"), (num_shared - i).alias("reach")
            ),
        )
        postings = sets.select("node", "size", inline_outer(prefix))
        smallest = F.min(struct("size", xxhash64("node").alias("region"))).alias(
            "smallest"
        )
        smallest_sets = (
            postings.groupBy("shingle").agg(smallest, _count()).where(col("count") > 1)
        )
        combined_size = col("size") + col("smallest.size")
        return (
            join_skewed(postings, smallest_sets, ["shingle"], "inner")
            .where(col("reach") * (100 + self.percent) >= self.percent * combined_size)
            .groupBy("smallest.region", "node")
            .agg(F.max(col("reach") / col("size")).alias("centrality"))
        )

    def _least_overlap(self) -> Column:
        return expr(f"(size * {self.percent} + 99) DIV 100")


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last. Rows with the same id and text share a key."""
    is_null_id = col("doc_id").isNull().alias("no_id")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _with_node_ids(sketches: DataFrame) -> DataFrame:
    """Assign each row a `node`: the minimum `serial` among rows with the same non-empty set."""
    non_empty = sketches.where(col("size") > 0)
    by_digest = non_empty.groupBy("digest").agg(F.min("serial").alias("node"), _count())
    rows = sketches.select(
        "row", "serial", "size", "digest", F.size("sample").alias("sampled")
    )
    return join_skewed(
        rows, by_digest.where(col("count") > 1), ["digest"], "left"
    ).select(
        "row", "serial", "size", "sampled", coalesce("node", "serial").alias("node")
    )


def _count() -> Column:
    return count("*").alias("count")
