"""Near-duplicate detection: MinHash LSH generates candidate pairs, and exact Jaccard verifies them.

Documents with identical shingle sets are merged first. Within a bucket, members are compared with a
hub rather than pairwise, so a bucket of any size costs one comparison per member. Two members may
be similar even though neither matches the hub, so members of buckets that still span several
components go through an exact prefix filter to find the few pairs that could be missing. Nothing is
capped, and the number of steps does not depend on the size of any component.
"""

import functools
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns, over, quoted
from riskloom.llm.frames import (
    save_lookup_table_with_count,
    save_lookup_table,
    with_kernel_columns,
)
from riskloom.llm.signatures import ShingleSets, overlaps
from riskloom.llm.words import records
from riskloom.operators.graph import connected_components
from riskloom.sources.tables import materialize_with_count, materialize

# Check one representative per component first if that cuts comparisons by more than this factor.
_WORTH_A_TRIAL = 100
_LINKS_PER_TASK = 500_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    bands: int = 48,
    band_rows: int = 5,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``similarity``; each connected component is labelled with its smallest id. Text is tokenized on
    ASCII whitespace, and only A to Z are case-folded. There are no false positives. A similar pair
    shares no bucket with probability ``(1 - similarity ** band_rows) ** bands``: two in a million
    for a pair exactly at the default threshold.

    Null or blank texts have no shingles and no edges. Rows with a null id are excluded. Rows that
    share an id count as one document, which can match on any of its texts and takes the largest
    shingle count. Other columns are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")

    def compute_signatures(batch: pa.Array) -> pa.StructArray:
        sets = ShingleSets(batch, shingle_words)
        digests = {"high": sets.digest(0), "low": sets.digest(1)}
        return records(
            size=sets.sizes, **digests, buckets=sets.buckets(bands, band_rows)
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    schema = "size bigint, high bigint, low bigint, buckets array<bigint>"
    signatures = materialize(
        with_kernel_columns(texts, "text", compute_signatures, schema).drop("text"),
        "signatures",
    )
    with_original = signatures.filter("size > 0").join(
        _find_duplicate_sets(signatures), ["high", "low"], "left"
    )
    collector = _EdgeCollector(
        shingle_words, Fraction(similarity).limit_denominator(1_000_000)
    )
    collector.add(
        with_original.filter("doc_id != original").selectExpr(
            "original AS a", "doc_id AS b"
        )
    )
    deduplicated = with_original.filter("doc_id = coalesce(original, doc_id)")
    collector.search(
        deduplicated.selectExpr("doc_id", "size", "explode(buckets) AS bucket"), texts
    )
    shingle_counts = signatures.groupBy("doc_id").agg(
        *aliased_columns(n_shingles="max(size)")
    )
    return collector.with_component(shingle_counts).selectExpr(
        "*", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows that share a retained id are deduplicated to the one with the longest text, with ties going
    to the text that sorts last. All rows with a null id are retained.
    """
    components = group_near_duplicates(docs, **options)
    dropped_ids = save_lookup_table(
        components.filter("NOT kept").select("doc_id"), "near-duplicates"
    )
    retained = docs.join(dropped_ids, "doc_id", "left_anti")
    id_counts = retained.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids, count = materialize_with_count(
        id_counts.filter("count > 1").select("doc_id"), "repeats"
    )
    if count:
        duplicate_rows = retained.join(duplicate_ids, "doc_id", "left_semi")
        row_structs = duplicate_rows.selectExpr("doc_id", "text", "struct(*) AS whole")
        longest_text_agg = aliased_columns(
            whole="max_by(whole, struct(length(text), text))"
        )
        deduplicated = (
            row_structs.groupBy("doc_id").agg(*longest_text_agg).select("whole.*")
        )
        retained = retained.join(duplicate_ids, "doc_id", "left_anti").union(
            deduplicated
        )
    return retained.select(*map(quoted, docs.columns))


def _find_duplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return each shingle set digest shared by multiple documents, with their smallest id."""
    digests = signatures.groupBy("high", "low").agg(
        *aliased_columns(original="min(doc_id)", last="max(doc_id)")
    )
    return save_lookup_table(
        digests.filter("original < last").drop("last"), "copied-sets"
    )


def _find_shared_keys(rows: DataFrame, key: str, id_col: str) -> tuple[DataFrame, int]:
    """Return the ``key`` values that span multiple ``id_col`` values, and the number of such keys.

    ``crowd`` is the row count per key. Skewed keys are reduced by partial aggregation here, and
    split by the adaptive skew join downstream.
    """
    key_stats = rows.groupBy(key).agg(
        *aliased_columns(crowd="count(*)", mixed=f"min({id_col}) < max({id_col})")
    )
    return save_lookup_table_with_count(
        key_stats.filter("mixed").drop("mixed"), f"shared-{key}"
    )


class _EdgeCollector:
    """Collects verified edges between documents ``a`` and ``b`` as tables in the shared folder."""

    def __init__(self, shingle_words: int, min_similarity: Fraction):
        self._shingle_words = shingle_words
        self._least = min_similarity
        self._links: list[DataFrame] = []
        self._count = 0
        self._groups: DataFrame | None = None

    def add(self, edges: DataFrame) -> None:
        materialized, count = materialize_with_count(edges, "links")
        self._links.append(materialized)
        if count:
            self._count, self._groups = self._count + count, None

    def with_component(self, rows: DataFrame) -> DataFrame:
        """Add ``component_id``: the smallest id in each ``doc_id``'s connected component."""
        if self._groups is None:
            edges = functools.reduce(DataFrame.union, self._links)
            num_partitions = max(math.ceil(self._count / _LINKS_PER_TASK), 1)
            components = connected_components(edges.coalesce(num_partitions))
            roots = components.groupBy("component").agg(
                *aliased_columns(root="min(account)")
            )
            with_root = components.join(save_lookup_table(roots, "roots"), "component")
            self._groups = save_lookup_table(
                with_root.selectExpr("account AS doc_id", "root"), "groups"
            )
        joined = rows.drop("component_id").join(self._groups, "doc_id", "left")
        return joined.selectExpr("*", "coalesce(root, doc_id) AS component_id").drop(
            "root"
        )

    def search(self, doc_buckets: DataFrame, texts: DataFrame) -> None:
        """Connect all similar documents within each LSH ``bucket``."""
        shared_buckets, count = _find_shared_keys(doc_buckets, "bucket", "doc_id")
        if not count:
            return
        members = materialize(doc_buckets.join(shared_buckets, "bucket"), "members")
        hub_scores = members.groupBy("doc_id").agg(
            *aliased_columns(company="sum(crowd)")
        )
        hub_scores = save_lookup_table(hub_scores, "candidates")
        texts = materialize(
            texts.join(hub_scores, "doc_id", "semi").distinct(), "candidate-texts"
        )

        # The member with the largest total bucket size (``company``) is the most central in its
        # cluster. It tends to be the hub of its other buckets too, so bands yield the same pairs.
        hub_expr = "max(struct(company, doc_id AS a, size AS a_size))"
        hubs = (
            members.join(hub_scores, "doc_id")
            .groupBy("bucket")
            .agg(*aliased_columns(hub=hub_expr))
        )
        hubs = save_lookup_table(hubs.select("bucket", "hub.a", "hub.a_size"), "hubs")
        hub_pairs = members.join(hubs, "bucket").filter("doc_id != a")
        candidate_pairs = hub_pairs.filter(
            self._suffices("least(size, a_size)", "size + a_size")
        )
        self._confirm(candidate_pairs.selectExpr("a", "doc_id AS b"), texts)

        unresolved_buckets, count = _find_shared_keys(
            self.with_component(hub_pairs), "bucket", "component_id"
        )
        if count:
            unresolved_ids = (
                hub_pairs.join(unresolved_buckets, "bucket", "semi")
                .select("doc_id")
                .distinct()
            )
            self._complete(
                texts.join(
                    save_lookup_table(unresolved_ids, "doubtful"), "doc_id", "semi"
                )
            )

    def _complete(self, texts: DataFrame) -> None:
        """Add the cross-component edges among these documents using an exact prefix filter.

        The overlap of two sets is bounded by the number of shingles either has from their rarest
        shared shingle onward. A document is first joined to one summary row per component and
        shingle, and to the component's members only if the summary passes that bound. This keeps
        boilerplate and the near misses around a large component cheap.
        """
        prefixes = materialize(self._prefixes(texts), "prefixes")
        component_matches = self._meetings(prefixes)
        match_count, pair_count = component_matches.selectExpr(
            "count(*)", "sum(members)"
        ).first()
        if not match_count:
            return
        if pair_count > _WORTH_A_TRIAL * match_count:
            self._confirm(component_matches.selectExpr("a", "likeliest AS b"), texts)
            prefixes = self.with_component(prefixes)
            component_matches = self._meetings(prefixes)
        candidate_filter = f"size <= a_size AND {self._suffices('least(rest, a_rest)', 'size + a_size')}"
        candidate_pairs = component_matches.join(
            self._as_smaller(prefixes), ["shingle", "component_id"]
        )
        self._confirm(
            candidate_pairs.filter(candidate_filter).selectExpr("a", "doc_id AS b"),
            texts,
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return each document's shingles that could be the rarest shared with another component.

        ``rest`` counts that shingle and the more frequent ones that also occur in other components.
        """
        shingle_words = self._shingle_words
        shingle_arrays = with_kernel_columns(
            self.with_component(texts).selectExpr("*", "xxhash64(text) AS text_key"),
            "text",
            lambda batch: records(
                shingles=ShingleSets(batch, shingle_words).as_lists()
            ),
            "shingles array<bigint>",
        ).selectExpr("* EXCEPT (text)", "bigint(size(shingles)) AS size")
        shingles = shingle_arrays.selectExpr(
            "* EXCEPT (shingles)", "explode(shingles) AS shingle"
        )
        shared_shingles, _ = _find_shared_keys(shingles, "shingle", "component_id")
        rank_expr = f"bigint(row_number() {over(['doc_id', 'text_key'], 'crowd DESC, shingle')}) AS rest"
        ranked = shingles.join(shared_shingles, "shingle").selectExpr(
            "* EXCEPT (text_key, crowd)", rank_expr
        )
        return ranked.filter(self._suffices("rest", "size + rest"))

    def _as_smaller(self, prefixes: DataFrame) -> DataFrame:
        """Return the shorter prefixes that suffice when the other set is at least as large."""
        return prefixes.filter(self._suffices("rest", "2 * size"))

    def _meetings(self, prefixes: DataFrame) -> DataFrame:
        """For each document ``a`` and shingle, find other components that may contain a match.

        Only matches no larger than ``a`` are considered.
        """
        margin_expr = self._surplus("rest", "size")
        summaries = (
            self._as_smaller(prefixes)
            .groupBy("shingle", "component_id")
            .agg(
                *aliased_columns(
                    members="count(*)", smallest="min(size)", room=f"max({margin_expr})"
                ),
                *aliased_columns(likeliest=f"max_by(doc_id, {margin_expr})"),
            )
        )
        probe_prefixes = prefixes.select(
            "shingle",
            *aliased_columns(
                a="doc_id", a_group="component_id", a_size="size", a_rest="rest"
            ),
        )
        candidate_filter = (
            f"a_group != component_id AND room >= a_size * {self._least.numerator}"
            f" AND smallest <= a_size AND {self._suffices('a_rest', 'a_size + smallest')}"
        )
        summaries = save_lookup_table(summaries, "prefix-summaries")
        return materialize(
            probe_prefixes.join(summaries, "shingle").filter(candidate_filter),
            "meetings",
        )

    def _confirm(self, candidate_pairs: DataFrame, texts: DataFrame) -> None:
        """Add an edge for each candidate pair whose exact Jaccard similarity meets the threshold.

        The adaptive skew join handles hubs with many candidates.
        """
        with_b_text = candidate_pairs.distinct().join(texts.toDF("b", "b_text"), "b")
        text_pairs = with_b_text.join(texts.toDF("a", "a_text"), "a")
        compute_overlaps = functools.partial(overlaps, size=self._shingle_words)
        with_overlap = with_kernel_columns(
            text_pairs,
            "struct(a_text, b_text)",
            compute_overlaps,
            "common long, either long",
        )
        similarity_filter = (
            f"common > 0 AND {self._suffices('common', 'common + either')}"
        )
        self.add(with_overlap.filter(similarity_filter).select("a", "b"))

    def _surplus(self, overlap: str, size_sum: str) -> str:
        numerator, denominator = self._least.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator} - ({size_sum}) * {numerator}"

    def _suffices(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate that checks the Jaccard threshold using integer arithmetic."""
        return f"{self._surplus(overlap, size_sum)} >= 0"
