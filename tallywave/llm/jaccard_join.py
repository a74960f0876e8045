"""Exact Jaccard self-join on word shingles using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Compute the document frequency of each shingle. Prune documents with too many unique shingles to reach the
   threshold, and deduplicate identical shingle sets.
2. Partition the remaining sets into groups of similar sets by MinHash, and store each group's token union.
3. Generate candidate pairs of groups that share a probe (one of a set's rarest shingles). Linked sets always share
   a probe, while a widely quoted passage is a probe only for documents that contain little else.
4. Use the target group's token union as an upper bound on its overlap with each query. Only queries that pass
   this filter are compared with the group's members.

Group size is bounded, so a large cluster of near-duplicates is spread over many tasks. Each group is first
compared with a single hub group. After that, only groups that could still merge two components are compared,
which keeps the cost linear in the cluster size. Document pairs are never materialised as rows.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm import token_groups
from tallywave.llm.components import connected_components, aggregate_for_skew_join
from tallywave.llm.corpus_counts import apply_with_corpus_counts
from tallywave.llm.texts import select_id_and_text, text_or_empty
from tallywave.llm.word_blocks import BLOCK_BYTES, build_word_blocks
from tallywave.llm.workspace import Workspace, workspace

GROUP_SIZE = 256


def _row_key() -> Column:
    """Build the key that identifies and orders rows: doc_id ascending with nulls last, then the text hash."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), text_hash
    )


def _build_shingle_sets(
    docs: DataFrame,
    n_words: int,
    threshold: Fraction,
    block_bytes: int,
    work: Workspace,
) -> DataFrame:
    keyed_docs = select_id_and_text(docs, _row_key().alias("row_key")).drop("doc_id")
    return apply_with_corpus_counts(
        work.store(build_word_blocks(keyed_docs, block_bytes)),
        [lambda block: token_groups.ShingleSets(block, n_words).document_counts()],
        partial(token_groups.describe_sets, n_words=n_words, threshold=threshold),
        f"row_key {keyed_docs.schema['row_key'].dataType.simpleString()}, {token_groups.SET_SCHEMA}",
        work,
    )


def _group_candidates(candidates: DataFrame, group_size: int) -> DataFrame:
    set_aggs = [
        F.first(name).alias(name)
        for name in ("signature", "n_shingles", "tokens", "probes")
    ]
    sets = candidates.groupBy("set_id").agg(F.count("*").alias("copies"), *set_aggs)
    sorted_sets = sets.repartitionByRange("signature", "set_id").sortWithinPartitions(
        "signature", "set_id"
    )
    return sorted_sets.mapInArrow(
        partial(token_groups.build_groups, group_size=group_size),
        token_groups.GROUP_SCHEMA,
    )


def _explode_members(groups: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode `array_col` into one row per group member, with the member's node id."""
    members = groups.select(
        "group_id", F.posexplode(array_col).alias("place", output_col)
    )
    return members.select(
        "group_id", (F.col("group_id") + F.col("place")).alias("node"), output_col
    )


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _distinct_group_pairs(probe_matches: DataFrame) -> DataFrame:
    id_cols = ("group_id", "other_id")
    pairs = probe_matches.select(
        F.greatest(*id_cols).alias("queries_id"), F.least(*id_cols).alias("target_id")
    )
    return pairs.filter(F.col("queries_id") != F.col("target_id")).distinct()


class _TokenGroupMatrix:
    """Inverted index over the stored groups, used to generate and compare candidate group pairs."""

    def __init__(self, groups: DataFrame, threshold: Fraction, work: Workspace):
        self.groups = groups
        self.threshold = threshold
        self.work = work
        self.postings = groups.select(
            "group_id", F.explode(F.array_distinct(F.flatten("probes"))).alias("probe")
        )
        hubs = self.postings.groupBy("probe").agg(
            F.min("group_id").alias("other_id"), F.count("*").alias("n_groups")
        )
        self.hubs = work.store(hubs.filter(F.col("n_groups") > 1))

    def hub_pairs(self) -> DataFrame:
        """Pair each group with the earlier group that is most often the hub (lowest group id) of its probes."""
        probe_matches = self.postings.join(self.hubs, "probe").filter(
            F.col("other_id") < F.col("group_id")
        )
        match_counts = probe_matches.groupBy(
            F.col("group_id").alias("queries_id"), "other_id"
        ).count()
        hub = F.max_by("other_id", F.struct("count", -F.col("other_id")))
        return match_counts.groupBy("queries_id").agg(hub.alias("target_id"))

    def pairs_with(self, postings: DataFrame) -> DataFrame:
        """Pair the group of each given posting with every other group that shares its probe."""
        return _distinct_group_pairs(
            self.postings.join(
                postings.selectExpr("probe", "group_id AS other_id"), "probe"
            )
        )

    def stray_postings(self, components: DataFrame) -> DataFrame:
        """Return the postings of sets outside the most common component for their probe.

        Every link between two components has such a set as at least one of its endpoints.
        """
        probes = _explode_members(self.groups, "probes", "own").select(
            "group_id", "node", F.explode("own").alias("probe")
        )
        shared_probes = probes.join(self.hubs, "probe", "left_semi")
        probe_roots = self.work.store(
            _with_roots(shared_probes, components)
            .select("probe", "root", "group_id")
            .distinct()
        )
        dominant_root = F.max(F.struct("count", "root"))["root"].alias("root")
        dominant_roots = aggregate_for_skew_join(
            probe_roots.groupBy("probe", "root").count(), "probe", dominant_root
        )
        return (
            probe_roots.join(dominant_roots, ["probe", "root"], "left_anti")
            .select("probe", "group_id")
            .distinct()
        )

    def links(self, pairs: DataFrame, within_groups: bool) -> DataFrame:
        """Compute the aggregated links between each pair of groups, and optionally within every group."""
        group = F.struct(*token_groups.TokenGroup._fields)
        # Hubs are on the target side. Join it last, when rows are wide enough for skewed partitions to be split.
        for side in ("queries", "target"):
            groups = self.groups.select(
                F.col("group_id").alias(f"{side}_id"), group.alias(side)
            )
            pairs = pairs.join(groups, f"{side}_id")
        pairs = pairs.select("queries", "target")
        if within_groups:
            pairs = pairs.union(
                self.groups.filter(F.size("sizes") > 1).select(group, group)
            )
        compare = partial(token_groups.compare_groups, threshold=self.threshold)
        return pairs.mapInArrow(compare, token_groups.LINK_SCHEMA)

    def all_links(self) -> DataFrame:
        """Compute all links, aggregated by member and group pair."""
        return self.links(self.pairs_with(self.postings), within_groups=True)

    def components(self) -> DataFrame:
        """Compute connected components, skipping comparisons between groups already known to be connected."""
        components = connected_components(
            self.links(self.hub_pairs(), within_groups=True), self.work
        )
        links = self.links(
            self.pairs_with(self.stray_postings(components)), within_groups=False
        )
        return connected_components(
            components.union(links.select(*components.columns)), self.work
        )


def _cluster_near_duplicates(
    docs: DataFrame,
    n_words: int,
    similarity: float,
    count_links: bool,
    group_size: int,
    block_bytes: int,
) -> DataFrame:
    """Return each row's row_key, n_shingles, first (the smallest row key in its component) and optionally n_links."""
    if n_words < 1 or group_size < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles and groups need a size of at least 1, and the similarity must lie in (0, 1]."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    with workspace(docs.sparkSession) as work:
        shingled_docs = work.store(
            _build_shingle_sets(docs, n_words, threshold, block_bytes, work)
        )
        candidates = shingled_docs.filter(F.col("set_id").isNotNull())
        pruned = shingled_docs.filter(F.col("set_id").isNull())
        matrix = _TokenGroupMatrix(
            work.store(_group_candidates(candidates, group_size)), threshold, work
        )
        sets = candidates.groupBy("set_id").agg(
            F.min("row_key").alias("first"), (F.count("*") - 1).alias("n_links")
        )
        sets = sets.join(_explode_members(matrix.groups, "set_ids", "set_id"), "set_id")
        if count_links:
            links = work.store(matrix.all_links())
            components = connected_components(links, work)
            sets = sets.join(
                links.groupBy("node").agg(F.sum("n_links").alias("to_others")),
                "node",
                "left",
            )
            sets = sets.withColumn(
                "n_links", F.col("n_links") + F.coalesce("to_others", F.lit(0))
            )
        else:
            components = matrix.components()
        sets = work.store(
            _with_roots(sets, components).select("set_id", "root", "first", "n_links")
        )
        min_row_keys = aggregate_for_skew_join(
            sets, "root", F.min("first").alias("first")
        )
        columns = ["row_key", "n_shingles", "first", *["n_links"] * count_links]
        clustered = candidates.join(
            sets.drop("first").join(min_row_keys, "root"), "set_id"
        ).select(columns)
        singletons = pruned.withColumns(
            {"first": F.col("row_key"), "n_links": F.lit(0)}
        ).select(columns)
        return work.deliver(clustered.union(singletons), "jaccard-join")


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    group_size: int = GROUP_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link all document pairs whose sets of `n_words`-word shingles meet the Jaccard `similarity` threshold.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are identified by 64-bit hashes. A text with
    fewer than `n_words` words forms a single shingle. A null text, or one without words, has no shingles or links.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the row's connected
    component; null only if all are null) and, with `count_links`, n_links (the number of other rows linked to it).
    Counting links requires comparing all group pairs in a near-duplicate cluster; finding components does not.
    Repeated rows count as duplicates, other columns are ignored, and `group_size` and `block_bytes` never affect
    the result.
    """
    clusters = _cluster_near_duplicates(
        docs, n_words, similarity, count_links, group_size, block_bytes
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return clusters.select(
        "row_key.doc_id", "n_shingles", component_id, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `jaccard_join` component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows without words have no links and are retained,
    but rows with the same id and text are always deduplicated.
    """
    clusters = _cluster_near_duplicates(
        docs, n_words, similarity, False, GROUP_SIZE, BLOCK_BYTES
    )
    keyed_docs = docs.select(
        _row_key().alias("row_key"), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return keyed_docs.join(
        clusters.filter(F.col("row_key") != F.col("first")), "row_key", "left_anti"
    ).select("row.*")
