"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

Identical sets are deduplicated before the join. Shingles are sorted by ascending frequency, so similar sets must
overlap in their *prefixes* (prefix filtering). Small sets are joined on fixed-size subsets of their prefixes. Large
sets would have too many subsets, so they probe the posting lists of their prefix shingles instead. The size threshold
between the two strategies minimises the estimated cost. Each candidate pair is verified against the full sets.

A large cluster of near-duplicates would generate quadratically many pairs. When only groups are needed, the members
of each long posting list are first compared with a single leader, and the join skips pairs that are already connected.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.shingles import build_candidate_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import Lookup, lookup_all, measured

SIZE_CLASSES_PER_DOUBLING = 4
# Cost estimation samples one in this many shingles. Sampling affects performance only, never the result.
COST_SAMPLE_MODULUS = 17


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` forms one
    shingle. Null or blank text has an empty set and never matches; rows with a null ``doc_id`` never match either.
    Texts are not truncated, duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.

    The remaining settings affect performance only: ``subset_size`` is the number of shingles per subset signature,
    ``boundary`` overrides the cost-based size threshold, ``crowd`` is the minimum posting list length for leader
    comparison, and ``tile`` is the side length of the block of pairs that one task generates.
    """

    shingle_words: int = 5
    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    crowd: int = 16
    tile: int = 1024

    @keeping_only_the_result
    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        membership, sets = self._distinct_sets(documents)
        prefixes = self._prefixes(sets.members)
        seed_components = connected_components(
            self._verified(self._pairs_with_leaders(prefixes), sets)
        )
        labelled = prefixes.drop("label").join(
            seed_components.toDF("id", "label"), "id", "left"
        )
        prefixes = materialize(labelled.withColumn("label", F.coalesce("label", "id")))

        edges = self._verified(self._candidates(prefixes), sets).selectExpr(
            "one_label AS one", "other_label AS other"
        )
        component_lookup = Lookup(
            connected_components(edges).toDF("label", "component"),
            ["label"],
            spread_by=["id"],
        )
        assigned = lookup_all(
            prefixes.select("id", "label"), [component_lookup], "left"
        )
        assigned = materialize(
            assigned.select("id", F.coalesce("component", "label").alias("component"))
        )
        min_ids = materialize(
            assigned.groupBy("component").agg(F.min("id").alias("least"))
        )
        resolved = materialize(
            lookup_all(
                assigned, [Lookup(min_ids, ["component"], spread_by=["id"])]
            ).select("id", "least")
        )
        joined = lookup_all(
            membership, [Lookup(resolved, ["id"], spread_by=["doc_id"])], "left"
        )
        return joined.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(least, id) AS component_id"
        )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the mapping from documents to sets.

        A set is identified by its minimum ``doc_id``. Pairs have ``one``, ``other`` (the larger id) and ``similarity``;
        the mapping has ``doc_id`` and ``set_id``. A cluster of near-duplicates produces quadratically many pairs.
        """
        membership, sets = self._distinct_sets(documents)
        edges = self._verified(self._candidates(self._prefixes(sets.members)), sets)
        return edges.select("one", "other", "similarity"), membership.selectExpr(
            "doc_id", "id AS set_id"
        )

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return each document's set ``id`` and a lookup of the deduplicated candidate sets."""
        doc_sets = build_candidate_sets(documents, self.shingle_words, self.percent)
        candidates = doc_sets.filter("digest IS NOT NULL")
        set_ids = materialize(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("id"))
        )
        with_set_ids = lookup_all(
            candidates.drop("shingles"),
            [Lookup(set_ids, ["digest"], spread_by=["doc_id"])],
        )
        singletons = doc_sets.filter("digest IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS id"
        )
        sets = candidates.selectExpr("doc_id AS id", "size", "shingles").join(
            set_ids, "id", "left_semi"
        )
        (set_lookup,) = measured(
            [Lookup(materialize(sets.dropDuplicates(["id"])), ["id"])]
        )
        return (
            materialize(singletons.unionByName(with_set_ids.drop("digest"))),
            set_lookup,
        )

    def _needed(self) -> Column:
        """Return the minimum overlap a set needs with another to meet the similarity threshold."""
        return F.expr(f"(size * {self.percent} + 99) DIV 100")

    def _may_link(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * (100 + self.percent) >= size_sum * self.percent

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Count each set's ``shared`` shingles and keep enough of the rarest for any match to have a subset in common."""
        exploded = sets.select("id", "size", F.explode("shingles").alias("shingle"))
        frequencies = materialize(
            exploded.groupBy("shingle").count().filter("count > 1")
        )
        ranked = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("ranked")
        with_counts = lookup_all(
            exploded, [Lookup(frequencies, ["shingle"], spread_by=["id"])]
        ).repartition("id")
        ordered = with_counts.groupBy("id", "size").agg(
            ranked, F.count("*").alias("shared")
        )
        slack = F.col("shared") - self._needed()
        prefix = F.slice("ranked", 1, (slack + self.subset_size).cast("int")).alias(
            "prefix"
        )
        return materialize(
            ordered.filter(slack >= 0).select(
                "id", "size", "shared", prefix, F.col("id").alias("label")
            )
        )

    def _entries(
        self, prefixes: DataFrame, subset_size: int = 1, sample_modulus: int = 1
    ) -> DataFrame:
        """A row for each subset of each prefix, keyed by ``signature``. Subsets of one make the inverted lists.

        ``rest`` counts the shingles from the subset's first on. It bounds the overlap with a set first met here.
        For estimates, ``one_in`` samples the first shingles.
        """
        postings = prefixes.select(
            "*", F.posexplode("prefix").alias("last", "signature")
        )
        postings = postings.withColumn("rest", F.col("shared") - F.col("last")).filter(
            F.col("rest") >= self._needed()
        )
        postings = postings.filter(F.col("signature") % sample_modulus == 0)
        for _ in range(subset_size - 1):
            next_shingles = F.posexplode(
                F.slice("prefix", F.col("last") + 2, F.size("prefix"))
            ).alias("step", "shingle")
            updates = {
                "last": F.col("last") + F.col("step") + 1,
                "signature": F.xxhash64("signature", "shingle"),
            }
            postings = (
                postings.select("*", next_shingles)
                .withColumns(updates)
                .drop("step", "shingle")
            )
        return postings.select("signature", "id", "label", "size", "rest")

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        """Pair the members of each long posting list with its leader, the set with the highest ``rest / size``."""
        postings = self._entries(prefixes)
        hot_keys = (
            postings.groupBy("signature")
            .count()
            .filter(F.col("count") >= self.crowd)
            .select("signature")
        )
        hot_postings = materialize(
            lookup_all(
                postings,
                [Lookup(materialize(hot_keys), ["signature"], spread_by=["id"])],
                "left_semi",
            )
        )
        leader_expr = F.max(
            F.struct(F.col("rest") / F.col("size"), "id", "size")
        ).alias("leader")
        leaders = materialize(hot_postings.groupBy("signature").agg(leader_expr))
        pairs = lookup_all(
            hot_postings, [Lookup(leaders, ["signature"], spread_by=["id"])]
        ).filter("id != leader.id")
        candidates = pairs.filter(
            self._may_link(
                F.least("rest", "leader.size"), F.col("size") + F.col("leader.size")
            )
        )
        return candidates.selectExpr("id AS one", "leader.id AS other").distinct()

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate pairs of sets with different labels, with no false negatives."""
        size_threshold = (
            self._cheapest_boundary(prefixes)
            if self.boundary is None
            else self.boundary
        )
        # A set whose minimum overlap is below the subset size must probe posting lists, regardless of its size.
        is_probe = (F.col("size") >= size_threshold) | (
            self._needed() < self.subset_size
        )
        max_forced_probe_size = (self.subset_size - 1) * 100 // self.percent
        is_indexed = (F.col("size") * 100 >= size_threshold * self.percent) | (
            self._needed() <= max_forced_probe_size
        )
        subset_postings = self._entries(
            prefixes.filter(~is_probe), self.subset_size
        ).withColumn("seeks", F.lit(True))
        shingle_postings = self._entries(prefixes.filter(is_indexed)).withColumn(
            "seeks", is_probe
        )
        return self._pairs_across_labels(subset_postings.unionByName(shingle_postings))

    def _cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Estimate the size threshold below which enumerating subsets is cheaper overall than probing posting lists.

        Subset counts give an upper bound. Near-duplicates that share a posting list also share many subsets,
        so below that bound both strategies are costed on a sample of the shingles.
        """
        binomial_factors = [
            F.greatest(F.size("prefix") - i, F.lit(0)) / (i + 1)
            for i in range(self.subset_size)
        ]
        limit = _choose_size_threshold(
            _posting_list_costs(self._entries(prefixes)),
            prefixes.select("size", math.prod(binomial_factors)),
        )
        small_sets = prefixes.filter(F.col("size") < limit)
        costs = [
            _posting_list_costs(self._entries(small_sets, size, COST_SAMPLE_MODULUS))
            for size in (1, self.subset_size)
        ]
        return _choose_size_threshold(*costs) if limit else 0

    def _pairs_across_labels(self, postings: DataFrame) -> DataFrame:
        """Self-join each posting list in tiles, without generating pairs within its most frequent label."""
        label_stats = postings.groupBy("signature", "label").agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("seeks").alias("seeks"),
        )
        list_stats = label_stats.groupBy("signature").agg(
            F.max_by("label", "n").alias("commonest"),
            F.min("size").alias("least_size"),
            F.ceil((F.sum("n") - F.max("n")) / self.tile).alias("rows"),
            F.ceil(F.sum("n") / self.tile).alias("columns"),
            F.max("seeks").alias("is_sought"),
        )
        multi_label_lists = Lookup(
            materialize(list_stats.filter("is_sought AND rows > 0")),
            ["signature"],
            spread_by=["id"],
        )
        can_match = self._may_link(F.col("rest"), F.col("size") + F.col("least_size"))
        eligible = materialize(
            lookup_all(postings, [multi_label_lists]).filter(can_match)
        )

        def assign_tiles(
            df: DataFrame, alias: str, salt_col: str, replicate_col: str
        ) -> DataFrame:
            posting = F.struct(
                "id",
                "label",
                "size",
                "rest",
                "seeks",
                F.expr("label = commonest AS is_common"),
            )
            all_tiles = F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)).alias(
                replicate_col
            )
            tile_keys = [F.pmod(F.xxhash64("id"), salt_col).alias(salt_col), all_tiles]
            return df.select("signature", posting.alias(alias), *tile_keys)

        minority = assign_tiles(
            eligible.filter("label != commonest"), "a", "rows", "columns"
        )
        joined = minority.join(
            assign_tiles(eligible, "b", "columns", "rows"),
            ["signature", "rows", "columns"],
        )
        pairs = joined.filter(
            "a.label != b.label AND (b.is_common OR a.id < b.id) AND (a.seeks OR b.seeks)"
        )
        candidates = pairs.filter(
            self._may_link(
                F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size")
            )
        )
        id_exprs = ["least(a.id, b.id) AS one", "greatest(a.id, b.id) AS other"]
        label_exprs = [
            "least(a.label, b.label) AS one_label",
            "greatest(a.label, b.label) AS other_label",
        ]
        return candidates.selectExpr(*id_exprs, *label_exprs).distinct()

    def _verified(self, pairs: DataFrame, sets: Lookup) -> DataFrame:
        """Return the (``one``, ``other``) pairs that meet the threshold, with their exact Jaccard ``similarity``."""
        lookups = [
            sets.renamed(side, f"{side}_size", f"{side}_set")
            for side in ("one", "other")
        ]
        overlap_expr = with_pushdown_barrier(
            F.size(F.array_intersect("one_set", "other_set")).cast("long")
        )
        overlap = F.col("overlap")
        size_sum = F.col("one_size") + F.col("other_size")
        matches = (
            lookup_all(materialize(pairs), lookups)
            .withColumn("overlap", overlap_expr)
            .filter(self._may_link(overlap, size_sum))
        )
        return materialize(
            matches.select(
                *pairs.columns, (overlap / (size_sum - overlap)).alias("similarity")
            )
        )


def _posting_list_costs(postings: DataFrame) -> DataFrame:
    """Return each posting list's maximum set ``size`` and its ``cost``: its length plus its cross-label pair count."""
    label_stats = postings.groupBy("signature", "label").agg(
        F.max("size").alias("size"), F.count("*").alias("n")
    )
    cost = (F.pow(F.sum("n"), 2) - F.sum(F.pow("n", 2))) / 2 + F.sum("n")
    return (
        label_stats.groupBy("signature")
        .agg(F.max("size").alias("size"), cost.alias("cost"))
        .drop("signature")
    )


def _choose_size_threshold(probe_costs: DataFrame, subset_costs: DataFrame) -> int:
    """Return the lowest-cost size threshold, given (set size, cost) rows for each strategy."""
    savings = probe_costs.union(
        subset_costs.toDF("size", "cost").withColumn("cost", -F.col("cost"))
    )
    savings_by_class = savings.groupBy(
        F.floor(F.log2("size") * SIZE_CLASSES_PER_DOUBLING)
    ).sum("cost")
    return min_cost_size_threshold(dict(savings_by_class.collect()))


def min_cost_size_threshold(savings: dict[int, float]) -> int:
    """Return the size threshold that maximises the cumulative savings from enumerating subsets of the sets below it."""
    savings_by_threshold = Counter({0: 0.0})
    running_total = 0.0
    for size_class, saving in sorted(savings.items()):
        running_total += saving
        savings_by_threshold[
            math.ceil(2 ** ((size_class + 1) / SIZE_CLASSES_PER_DOUBLING))
        ] = running_total
    return savings_by_threshold.most_common(1)[0][0]
