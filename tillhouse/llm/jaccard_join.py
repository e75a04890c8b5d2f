"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (*links*) are found by T-occurrence search over inverted lists (see ``divide_skip``).
The rest of this module partitions the corpus into small indexes without missing any link.

1. Prefix filtering: each document emits postings for its first shingles in hash order. The prefix
   length is the number of shingles a match may lack, plus an extra length. The prefixes of two
   linked documents must overlap by at least that extra length.
2. Postings are counted per shingle. A document is assigned to a candidate *group* for each shared
   prefix shingle, except the most frequent (extra length - 1). Linked documents therefore share a
   group, and most documents are in none. A group is keyed by the smallest digest prefix among the
   documents that post the shingle, so one group can cover all shingles shared by near duplicates.
3. Documents with identical shingle sets form one equivalence *class*. A group's classes are indexed
   and searched in one task. Large groups are partitioned, with one task per pair of partitions
   (a *tile*).
4. Each task returns link counts and a spanning forest rather than pairs. The forests are merged
   into connected components.

Partitions of a large group are first compared only with their neighbours, which connects a cluster
of near duplicates in linear time. Then only the classes outside the group's largest component are
compared with all partitions. Comparing all partition pairs is only needed to count every link.
Shingles are compared by 64-bit hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    nvl,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import (
    flatten_binary_column,
    deduplicate_segments,
    flatten_list_column,
    to_list_column,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.blocks import BLOCK_BYTES, DocumentBlocks, KeyedAggregation
from tillhouse.llm.divide_skip import InvertedIndex
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    expand_by_row_count,
    select_one_row_per_document,
    exclude_documents,
)
from tillhouse.llm.parts import hash_bucket, replicate_for_salted_join
from tillhouse.llm.tasks import Columns, map_groups, stored
from tillhouse.llm.words import hash_shingles, hash_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_CLASSES_PER_PART = 1024
_NEIGHBOURS = 2
_POSTING = np.dtype([("count", np.uint32), ("group", np.uint32)])
_NODE = "struct<doc_id: long, text_hash: long>"
_FOREST = f"node {_NODE}, root {_NODE}, links long"


def link_documents(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct sequences of ``width`` words; a shorter text is a single shingle. Two rows are linked
    if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the other directly linked rows.

    A null or blank text has no shingles and no links. A row with a null id has no links and no
    component. Rows that share an id are each matched on their own text. Texts are never truncated,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    linked_df = _find_components(docs, width, min_percent, block_bytes, count_links)
    component_id = col("root.doc_id").alias("component_id")
    result_df = expand_by_row_count(
        linked_df.select("doc_id", "n_shingles", component_id, "n_links", "rows")
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one full row per ``link_documents`` component, choosing the smallest id."""
    linked_df = _find_components(docs, width, min_percent, block_bytes, False).filter(
        "n_links > 0"
    )
    is_first = (struct(*DOCUMENT_KEY) == col("root")).alias("is_first")
    linked_df = stored(
        linked_df.select(*DOCUMENT_KEY, is_first, "rows").filter(
            "NOT is_first OR rows > 1"
        )
    )
    remaining_df = exclude_documents(docs, linked_df)
    duplicate_roots_df = linked_df.filter("is_first")
    return (
        remaining_df
        if duplicate_roots_df.isEmpty()
        else remaining_df.union(select_one_row_per_document(docs, duplicate_roots_df))
    )


def _find_components(
    docs: DataFrame, width: int, percent: int, block_bytes: int, count_links: bool
) -> DataFrame:
    """Return each distinct document with the key of its connected component's ``root``.

    If ``count_links`` is false, ``n_links`` only indicates whether any link exists.
    """
    if not 0 < percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    postings = KeyedAggregation(
        _POSTING,
        partial(_build_shingle_postings, width=width, percent=percent),
        _aggregate_postings,
    )
    assigned_df = DocumentBlocks(docs, block_bytes).map_with_totals(
        postings,
        partial(_choose_groups, percent=percent),
        "doc_id long, text_hash long, rows long, n_shingles long, digest binary, "
        "groups array<long>, text string",
    )
    assigned_df = stored(assigned_df)
    classes_df = _build_equivalence_classes(assigned_df.filter(size("groups") > 0))

    def search_tiles(tiles_df: DataFrame) -> DataFrame:
        search = partial(_search_tile, width=width, percent=percent)
        return stored(map_groups(tiles_df, ["tile"], search, _FOREST))

    groups_df = _find_candidate_groups(classes_df, block_bytes)
    forest_df = search_tiles(
        _build_partition_pair_tiles(
            _get_group_members(classes_df, groups_df), count_links
        )
    )
    roots_df = connected_components(forest_df.select("node", "root"))
    large_groups_df = groups_df.filter(col("parts") > 2 * _NEIGHBOURS + 1)
    if not count_links and not large_groups_df.isEmpty():
        second_pass_df = search_tiles(
            _build_unconnected_class_tiles(
                _get_group_members(classes_df, large_groups_df), roots_df, block_bytes
            )
        )
        roots_df = connected_components(
            roots_df.union(second_pass_df.select("node", "root"))
        )
        forest_df = forest_df.union(second_pass_df)

    link_counts_df = forest_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = classes_df.join(link_counts_df, "node", "left").join(
        roots_df, "node", "left"
    )
    components_df = components_df.select(
        "digest",
        coalesce("root", "node").alias("root"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return salted_join(
        assigned_df.drop("groups", "text"), components_df, ["digest"], "left"
    ).withColumns(
        {
            "root": coalesce("root", struct(*DOCUMENT_KEY)),
            "n_links": nvl("n_links", lit(0)),
        }
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_segments(*hash_shingles(*hash_words(texts), width))


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    return -(-sizes * percent // 100)


def _extra_prefix_length(sizes: np.ndarray) -> np.ndarray:
    """Return the number of extra shingles to include in each prefix.

    A longer prefix lets a document contain more common phrases without being assigned to a group.
    """
    return sizes // 6 + 12


def _build_shingle_postings(
    block: pa.Table, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray, tuple]:
    shingles, sizes = _build_shingle_sets(block["text"], width)
    offsets = lengths_to_offsets(sizes)
    is_eligible = block["doc_id"].is_valid().to_numpy() & (sizes > 0)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)]
    )
    prefix_lengths = (
        sizes - _min_overlap(sizes, percent) + _extra_prefix_length(sizes)
    ).clip(0, sizes) * is_eligible
    postings = np.empty(prefix_lengths.sum(), _POSTING)
    postings["count"] = np.repeat(block["rows"].to_numpy().clip(max=2), prefix_lengths)
    postings["group"] = np.repeat(
        flatten_binary_column(digests)[0].view(np.uint32)[::4], prefix_lengths
    )
    state = sizes, prefix_lengths, pc.if_else(is_eligible, digests, None)
    return mix64(shingles[concat_ranges(offsets[:-1], prefix_lengths)]), postings, state


def _aggregate_postings(postings: np.ndarray, starts: np.ndarray) -> np.ndarray:
    totals = np.empty(len(starts), _POSTING)
    counts = np.add.reduceat(postings["count"].astype(np.int64), starts)
    totals["count"] = counts.clip(max=np.iinfo(np.uint32).max)
    totals["group"] = np.minimum.reduceat(postings["group"], starts)
    return totals


def _choose_groups(
    block: pa.Table, totals: np.ndarray, state: tuple, percent: int
) -> Columns:
    """Assign candidate groups to each document, keeping its text only if it has a group."""
    sizes, prefix_lengths, digests = state
    is_shared = totals["count"] > 1
    doc_idx = lengths_to_segment_ids(prefix_lengths)[is_shared]
    shared = totals[is_shared]
    rarest_first = shared["group"][
        np.lexsort((shared["group"], shared["count"], doc_idx))
    ]
    counts = np.bincount(doc_idx, minlength=len(block))
    min_overlap = _min_overlap(sizes, percent)
    n_selected = (
        counts - np.minimum(_extra_prefix_length(min_overlap), min_overlap) + 1
    ).clip(0, counts)
    groups, counts = deduplicate_segments(
        rarest_first[concat_ranges(lengths_to_offsets(counts)[:-1], n_selected)],
        n_selected,
    )
    return [
        *block.select([*DOCUMENT_KEY, "rows"]).columns,
        sizes,
        digests,
        to_list_column(groups.astype(np.int64), counts),
        pc.if_else(counts > 0, block["text"], None),
    ]


def _build_equivalence_classes(docs: DataFrame) -> DataFrame:
    """Return one representative document (``node``) and the row count for each shingle set."""
    first = F.min(struct(struct(*DOCUMENT_KEY).alias("node"), "groups", "text")).alias(
        "first"
    )
    classes_df = docs.groupBy("digest").agg(first, F.sum("rows").alias("copies"))
    text_bytes = octet_length("first.text").alias("bytes")
    return stored(classes_df.select("digest", "first.*", "copies", text_bytes))


def _partition_count(partition_bytes: int) -> Column:
    """Return an aggregate expression for the fractional number of partitions the classes need."""
    return greatest(F.sum("bytes") / partition_bytes, count("*") / _CLASSES_PER_PART)


def _find_candidate_groups(classes_df: DataFrame, partition_bytes: int) -> DataFrame:
    """Return each ``group`` that needs searching, with its partition count in ``parts``.

    A group is pruned if it has one member, or if all its members list the same earlier group first.
    """
    first_group = col("groups")[0]
    group = col("group")
    is_covered = (F.min(first_group) == F.max(first_group)) & (
        F.max(first_group) < group
    )
    n_partitions = when(
        (count("*") > 1) & ~is_covered, ceil(_partition_count(partition_bytes))
    ).alias("parts")
    members_df = classes_df.withColumn("group", explode("groups"))
    return stored(members_df.groupBy(group).agg(n_partitions).dropna())


def _get_group_members(classes_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return one row per member class of each given group, without shuffling texts by group."""
    memberships_df = classes_df.select("node", explode("groups").alias("group"))
    matched_df = salted_join(memberships_df, groups_df, ["group"])
    node_groups_df = matched_df.groupBy("node").agg(
        collect_list(struct("group", "parts")).alias("seats")
    )
    return classes_df.join(node_groups_df, "node").select(
        *classes_df.columns, inline("seats")
    )


def _build_partition_pair_tiles(members_df: DataFrame, all_pairs: bool) -> DataFrame:
    """Pair each partition with itself and its ring neighbours, or with all if ``all_pairs``."""
    partition = hash_bucket("parts", "digest")
    n_partitions = col("parts")
    other = col("other")
    radius = least(
        floor(n_partitions / 2), n_partitions if all_pairs else lit(_NEIGHBOURS)
    )
    neighbours = transform(
        sequence(-radius, radius), lambda offset: pmod(partition + offset, n_partitions)
    )
    paired_df = members_df.withColumn("other", explode(array_distinct(neighbours)))
    tile_keys = [least(partition, other), greatest(partition, other)]
    return _assign_tiles(
        paired_df, tile_keys, is_query=partition >= other, is_target=partition <= other
    )


def _build_unconnected_class_tiles(
    members_df: DataFrame, roots_df: DataFrame, partition_bytes: int
) -> DataFrame:
    """Build tiles comparing classes outside a group's largest component with the whole group."""
    member_roots_df = stored(
        members_df.join(roots_df, "node", "left").withColumn(
            "root", nvl("root", "node")
        )
    )
    components_df = member_roots_df.groupBy("group", "root").agg(
        _partition_count(partition_bytes).alias("load")
    )
    largest_df = components_df.groupBy("group").agg(
        max_by("root", "load").alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("visits"),
    )
    targets_df = salted_join(
        member_roots_df, stored(largest_df.filter("visits > 0")), ["group"]
    )
    replicated_df = replicate_for_salted_join(
        targets_df, targets_df.filter("root != largest"), "digest"
    )
    return _assign_tiles(
        replicated_df, ["part", "visit"], col("is_visitor"), ~col("is_visitor")
    )


def _assign_tiles(
    df: DataFrame, tile_keys: list, is_query: Column, is_target: Column
) -> DataFrame:
    return df.select(
        concat_ws("/", "group", *tile_keys).alias("tile"),
        is_query.alias("is_query"),
        is_target.alias("is_target"),
        F.filter("groups", lambda group: group < col("group")).alias("earlier_groups"),
        "node",
        "copies",
        "text",
    )


def _search_tile(tile: pa.Table, width: int, percent: int) -> Columns:
    """Return each linked class with its local root and the number of rows it links to in this tile.

    Two classes that share several groups are only compared in the first of them.
    """
    tile = tile.sort_by(
        [(pc.field("node", name), "ascending") for name in DOCUMENT_KEY]
    )
    shingles, sizes = _build_shingle_sets(tile["text"], width)
    index = InvertedIndex(shingles, sizes)
    earlier_group_index = InvertedIndex(*flatten_list_column(tile["earlier_groups"]))
    is_query, is_target, copies = (
        tile[c].to_numpy() for c in ("is_query", "is_target", "copies")
    )
    min_overlap = _min_overlap(sizes, percent)
    record_ids = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    root = record_ids.copy()
    for query in np.flatnonzero(is_query):
        is_candidate = (
            is_target & (sizes >= min_overlap[query]) & (min_overlap <= sizes[query])
        )
        is_candidate[query:] &= ~is_query[query:]
        is_candidate &= (
            earlier_group_index.probe(earlier_group_index.lists_of(query), record_ids)
            == 0
        )
        if not is_candidate.any():
            continue
        matches, overlap = index.search(
            index.lists_of(query), min_overlap[query], is_candidate
        )
        matches = matches[
            100 * overlap >= percent * (sizes[query] + sizes[matches] - overlap)
        ]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        is_merged = np.zeros(len(tile), bool)
        is_merged[root[matches]] = is_merged[root[query]] = True
        root[is_merged[root]] = is_merged.argmax()
    linked_idx = np.flatnonzero(link_counts)
    return [
        tile["node"].take(linked_idx),
        tile["node"].take(root[linked_idx]),
        link_counts[linked_idx],
    ]
