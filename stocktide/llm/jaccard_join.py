"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

The incidence matrix has a row per distinct text and a column per shingle; multiplying it by its transpose gives
the intersection sizes. Set-size bounds prune nearly all of that product without missing any match:

1. A column with a single entry contributes to no intersection, and a row with too few other columns can't match.
2. Similar rows are grouped into a *family*, which is split into *blocks* of bounded size. A row is *loose* if it has
   too few shared shingles to match a row of equal size. Loose rows never match each other, so they get separate families.
3. Prefix filtering: with columns ordered from rare to common, two rows can only match if their prefixes share a
   column (Xiao et al., "Efficient Similarity Joins", 2008). Family pairs that fail this filter are never multiplied.

A *tile* multiplies two blocks in one task, and returns one row per matched text instead of one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    expand_ranges,
    group_into_lists,
    lengths_to_offsets,
    run_start_mask,
)
from stocktide.llm.count_tables import (
    BLOCK_BYTES,
    KeyCounts,
    partition_distinct_texts,
    argsort_hashes,
    join_corpus_counts,
)
from stocktide.llm.frames import text_digest, text_or_empty, unique_column_name
from stocktide.llm.sparse_product import overlap_counts, label_connected_components
from stocktide.llm.words import WHITE_SPACE, TokenizedTexts, extend_ngram_hashes
from stocktide.operators.components import connected_components
from stocktide.operators.joins import join_dimension
from stocktide.sources.scratch import materialize, materialize_with_metrics

# Each distinct text is identified by its digest and ordered by its smallest doc_id.
_NODE_TYPE = "struct<no_id: boolean, doc_id: bigint, digest: binary>"
_ROW_SCHEMA = f"node {_NODE_TYPE}, copies bigint, n_shingles bigint, family bigint, columns array<bigint>"
_EDGE_SCHEMA = f"node {_NODE_TYPE}, root {_NODE_TYPE}, n_links bigint"
_IS_LOOSE_FAMILY = "family & 1 = 1"
_TILE_KEYS = ("home", "home_block", "visit")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text of fewer than
    ``shingle_words`` words is one shingle. Shingles are compared by 64-bit hash. The other settings limit
    per-task memory and don't affect results.

    Null or blank texts match nothing. Long texts are not truncated. Duplicate rows match each
    other. Null ids sort last. Empty input returns no rows.
    """

    shingle_words: int = 5
    min_percent: int = 80
    counting_bytes: int = BLOCK_BYTES
    block_rows: int = 512
    block_entries: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent from 1 to 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the smallest id in the connected component. Other input columns are ignored. Counting edges
        multiplies every pair of blocks in a family; exact duplicates share one matrix row and add no cost.
        """
        incidence = self._incidence_rows(docs)
        edges = self._links(incidence.filter("family IS NOT NULL"), all_links=True)
        texts = (
            incidence.join(
                connected_components(edges.select("node", "root")), "node", "left"
            )
            .join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .withColumns(
                {
                    "digest": F.col("node.digest"),
                    "leader": F.coalesce("component", "node"),
                }
            )
        )
        return join_dimension(
            docs.select("doc_id", text_digest().alias("digest")), texts, "digest"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "CASE WHEN n_shingles = 0 THEN doc_id WHEN NOT leader.no_id THEN leader.doc_id END AS component_id",
            "IF(n_shingles = 0, 0, copies - 1 + coalesce(n_links, 0)) AS n_links",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per connected component, preserving all columns of ``docs``.

        Texts already known to be connected aren't compared, which skips most of the product for very large groups.
        """
        incidence = self._incidence_rows(docs)
        edges = self._links(incidence.filter("family IS NOT NULL"), all_links=False)
        duplicates = connected_components(edges.select("node", "root")).filter(
            "node != component"
        )
        node_col = unique_column_name(docs, "node")
        canonical = (
            incidence.filter("n_shingles > 0")
            .join(duplicates, "node", "anti")
            .select(F.col("node").alias(node_col))
        )
        deduped = (
            docs.withColumn(node_col, _node_key())
            .join(canonical, node_col, "semi")
            .dropDuplicates([node_col])
            .drop(node_col)
        )
        return deduped.unionByName(
            docs.filter(~text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
        )

    def _incidence_rows(self, docs: DataFrame) -> DataFrame:
        """Build one matrix row per distinct text. Match candidates get a ``family`` and their shared ``columns``."""
        texts = docs.select(
            text_or_empty().alias("text"), "doc_id", F.lit(1).alias("copies")
        )
        blocks, n_blocks = partition_distinct_texts(
            texts, self.counting_bytes, doc_id="min", copies="sum"
        )
        blocks = blocks.select("block", "text", _node_key().alias("node"), "copies")
        return materialize(
            join_corpus_counts(blocks, n_blocks, self._tally, self._prune, _ROW_SCHEMA),
            "incidence",
        )

    def _entries(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the column (shingle hash) and row index of every nonzero matrix entry, sorted by column."""
        words = TokenizedTexts.of(texts["text"].combine_chunks(), WHITE_SPACE)
        word_hashes, text_starts = words.spaced(words.hashes(), self.shingle_words - 1)
        shingle_hashes = word_hashes
        for shift in range(1, self.shingle_words):
            shingle_hashes = extend_ngram_hashes(
                shingle_hashes[:-1], word_hashes[shift:]
            )
        rows, positions = expand_ranges(
            text_starts,
            np.maximum(words.counts - self.shingle_words + 1, words.counts > 0),
        )
        columns = shingle_hashes[positions]
        order = argsort_hashes(columns)
        columns, rows = columns[order], rows[order]
        is_distinct = run_start_mask(columns) | run_start_mask(rows)
        return columns[is_distinct], rows[is_distinct]

    def _tally(self, texts: pa.Table) -> list[KeyCounts]:
        columns, _ = self._entries(texts)
        run_starts = np.flatnonzero(run_start_mask(columns))
        return [(columns[run_starts], np.diff(run_starts, append=len(columns)))]

    def _prune(self, texts: pa.Table, totals: list[np.ndarray]) -> pa.Table:
        columns, rows = self._entries(texts)
        doc_freqs = totals[0][np.cumsum(run_start_mask(columns)) - 1]
        sizes = np.bincount(rows, minlength=len(texts))
        overlap_slack = (
            np.bincount(rows[doc_freqs > 1], minlength=len(texts))
            - (self.min_percent * sizes + 99) // 100
        )
        candidate_idx = np.flatnonzero((doc_freqs > 1) & (overlap_slack >= 0)[rows])
        candidate_idx = candidate_idx[
            np.lexsort((doc_freqs[candidate_idx], rows[candidate_idx]))
        ]
        columns = columns[candidate_idx].view(np.int64)
        rows = rows[candidate_idx]
        doc_freqs = doc_freqs[candidate_idx]

        # Key each family by its minimum shingle hash. Exclude shingles far more frequent than those in the row's
        # prefix, or boilerplate would group unrelated texts together.
        n_shared = np.bincount(rows, minlength=len(texts))
        is_eligible = (
            doc_freqs
            <= 2 * doc_freqs[(lengths_to_offsets(n_shared)[:-1] + overlap_slack)[rows]]
        )
        families = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(families, rows[is_eligible], columns[is_eligible])
        is_loose = (100 + self.min_percent) * n_shared < 2 * self.min_percent * sizes
        return pa.table(
            {
                "node": texts["node"],
                "copies": texts["copies"],
                "n_shingles": sizes,
                "family": pa.array(families & ~1 | is_loose, mask=n_shared == 0),
                "columns": group_into_lists(rows, columns, len(texts)),
            }
        )

    def _links(self, incidence: DataFrame, all_links: bool) -> DataFrame:
        """Return ``_EDGE_SCHEMA`` rows counting every edge once if ``all_links``, else just enough to connect components."""
        families, max_blocks = self._families(incidence)
        if all_links or max_blocks <= 2:
            block_pairs = _pair_nearby_blocks(families, max_blocks).unionByName(
                self._visits_between(incidence, families)
            )
            return self._multiply(incidence, families, block_pairs)
        # A few tiles per block connect most of a large group. Each component becomes a family with no further internal tiles.
        seed_pairs = self._visits_between(incidence, families).filter("home_block = 0")
        seed_edges = self._multiply(
            incidence,
            families,
            _pair_nearby_blocks(families, 1).unionByName(seed_pairs),
        )
        incidence = incidence.join(
            connected_components(seed_edges.select("node", "root")), "node", "left"
        )
        family = F.expr(
            f"IF(component IS NULL AND {_IS_LOOSE_FAMILY}, family, xxhash64(coalesce(component, node)))"
        )
        incidence = materialize(incidence.withColumn("family", family), "regrouped")
        families, _ = self._families(incidence)
        return seed_edges.unionByName(
            self._multiply(
                incidence, families, self._visits_between(incidence, families)
            )
        )

    def _families(self, incidence: DataFrame) -> tuple[DataFrame, int]:
        """Return per-family size statistics, with ``load`` measured in full blocks, and the maximum block count."""
        load = F.greatest(
            F.size("columns") / self.block_entries, F.lit(1 / self.block_rows)
        )
        families = incidence.groupBy("family").agg(
            F.sum(load).alias("load"), F.count("family").alias("members")
        )
        families = families.withColumn("blocks", F.expr("least(ceil(load), members)"))
        families, metrics = materialize_with_metrics(
            families, "families", blocks=F.max("blocks")
        )
        return families, metrics["blocks"] or 0

    def _visits_between(self, incidence: DataFrame, families: DataFrame) -> DataFrame:
        """Return candidate block pairs across families, keyed by the larger family (``home``). Small families share a tile."""
        # Positional filter: the maximum size of a matching row if this column is the first that the two rows share.
        max_size_sql = f"(remaining - pos) * {100 + self.min_percent}L DIV {self.min_percent} - n_shingles"
        prefix_sql = f"slice(columns, 1, CAST(size(columns) - ({self.min_percent} * n_shingles + 99) DIV 100 + 1 AS int))"
        prefix_index = (
            incidence.selectExpr(
                "family",
                "n_shingles",
                "size(columns) AS remaining",
                f"posexplode({prefix_sql})",
            )
            .groupBy("family", "col")
            .agg(
                F.expr("min(n_shingles) AS smallest"),
                F.expr(f"max({max_size_sql}) AS reach"),
                F.expr(f"bool_or({max_size_sql} >= n_shingles) AS fits_larger"),
            )
        )
        join_condition = "a.col = b.col AND a.family != b.family AND a.smallest <= b.reach AND b.smallest <= a.reach"
        pairs = (
            prefix_index.filter("fits_larger")
            .alias("a")
            .join(prefix_index.alias("b"), F.expr(join_condition))
        )
        pairs = pairs.selectExpr(
            "least(a.family, b.family)", "greatest(a.family, b.family)"
        ).distinct()
        sizes = families.select("family", F.struct("load", "family", "blocks"))
        pairs = join_dimension(
            join_dimension(pairs.toDF("a", "b"), sizes.toDF("a", "one"), "a"),
            sizes.toDF("b", "other"),
            "b",
        )
        probe_blocks = pairs.selectExpr(
            "greatest(one, other) AS host", "least(one, other) AS guest"
        ).selectExpr(
            "*", "guest.family", "explode(sequence(0, guest.blocks - 1)) AS block"
        )
        cumulative_load = F.sum(F.expr("guest.load / guest.blocks")).over(
            Window.partitionBy("host").orderBy("family", "block")
        )
        return probe_blocks.withColumn("visit", F.floor(cumulative_load)).selectExpr(
            "host.family AS home",
            "explode(sequence(0, host.blocks - 1)) AS home_block",
            "visit",
            "family",
            "block",
        )

    def _multiply(
        self, incidence: DataFrame, families: DataFrame, block_pairs: DataFrame
    ) -> DataFrame:
        large_families = families.filter("blocks > 1").select("family", "blocks")
        block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
        blocked_rows = join_dimension(
            incidence, materialize(large_families, "crowded-families"), "family", "left"
        ).withColumn("block", block)
        unpivot_sql = "stack(2, home, home_block, true, family, block, false) AS (family, block, hosts)"
        tile_assignments = (
            block_pairs.selectExpr(*_TILE_KEYS, unpivot_sql)
            .groupBy(*_TILE_KEYS, "family", "block")
            .agg(
                F.expr("bool_or(hosts) AS on_left"),
                F.expr("bool_or(NOT hosts) AS on_right"),
            )
        )
        tile_rows = blocked_rows.join(
            materialize(tile_assignments, "tile-seats"), ["family", "block"]
        )
        tiles = tile_rows.select(
            *_TILE_KEYS,
            "on_left",
            "on_right",
            "node",
            "copies",
            "n_shingles",
            "columns",
        ).groupBy(*_TILE_KEYS)
        return materialize(
            tiles.applyInArrow(lambda tile: self._multiply_tile(tile), _EDGE_SCHEMA),
            "links",
        )

    def _multiply_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.take(pc.sort_indices(pc.struct_field(tile["node"], "doc_id")))
        on_left = tile["on_left"].to_numpy()
        on_right = tile["on_right"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        copies = tile["copies"].to_numpy()
        overlaps = overlap_counts(tile["columns"].combine_chunks(), on_left, on_right)
        unions = sizes[on_left, None] + sizes[on_right] - overlaps
        left_idx, right_idx = np.nonzero(100 * overlaps >= self.min_percent * unions)
        src = np.flatnonzero(on_left)[left_idx]
        dst = np.flatnonzero(on_right)[right_idx]
        # Multiplying a block by itself yields every edge twice, plus a self-loop for each row.
        is_unique_edge = (src < dst) | ~on_right[src]
        src = src[is_unique_edge]
        dst = dst[is_unique_edge]
        n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile["node"].take(label_connected_components(len(tile), src, dst))
        return pa.table(
            {"node": tile["node"], "root": roots, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)


def _pair_nearby_blocks(families: DataFrame, distance: int) -> DataFrame:
    """Pair each block with itself and the ``distance`` preceding blocks in its family, using negative tile ids."""
    home_blocks = families.filter(f"members > 1 AND NOT {_IS_LOOSE_FAMILY}")
    home_blocks = home_blocks.selectExpr(
        "family", "explode(sequence(0, blocks - 1)) AS home_block"
    )
    block_pairs = home_blocks.selectExpr(
        "*",
        f"explode(sequence(greatest(home_block - {distance}, 0), home_block)) AS block",
    )
    return block_pairs.selectExpr(
        "family AS home", "home_block", "-1 - block AS visit", "family", "block"
    )


def _node_key() -> Column:
    return F.struct(
        F.isnull("doc_id"), F.coalesce("doc_id", F.lit(0)), text_digest()
    ).cast(_NODE_TYPE)
