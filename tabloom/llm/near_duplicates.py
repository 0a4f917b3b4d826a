"""Near-duplicate detection using HyperMinHash LSH, verified against full shingle sets.

Exact duplicates are collapsed to one representative sketch. Representatives that match on a band of
registers share a bucket. Buckets are processed in bounded-size tiles: pairs are filtered by
estimated similarity, candidates are verified exactly, and a task emits only edges that merge
components. Each pair is evaluated only in its first matching band.

Oversized buckets, which do not fit in one tile, take two passes. First, members are compared within
blocks in a few of their oversized buckets, which connects a large cluster of near-duplicates in
linear time. Then each member outside a bucket's largest component is compared with all other
members, so no edge is missed. Members with many rare shingles are pruned from that comparison: they
can provably only match texts that share one of those shingles, so the few documents containing each
rare shingle are compared in a separate tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabloom.errors import InputError
from tabloom.llm import hyperminhash
from tabloom.llm.components import connected_components
from tabloom.llm.documents import exclude_ids, deduplicate_by_id, keep_ids, text_digest
from tabloom.llm.tasks import Record, map_groups, map_rows, row_udf, utf8
from tabloom.llm.words import ngram_hashes, split_words, word_hashes
from tabloom.operators.ranking import top_k
from tabloom.sources.storage import Store, get_scratch_location, work_tables

_EARLY_BUCKETS = 3
_TILE_KEYS = ["band", "tile"]
_POSTINGS_SCHEMA = "shingle bigint, texts bigint, ids array<bigint>"
_CANDIDATES_SCHEMA = (
    "band int, tile bigint, doc_id bigint, component bigint, partners array<bigint>"
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two texts match if their shingle sets, with `shingle_words` words per shingle, have a Jaccard
    similarity of at least `threshold`. With 48 `bands` of 5 `band_registers`, the false negative
    rate at exactly 0.75 is about two in a million. A tile contains one or two blocks of about
    `block_documents` documents each. A shingle is rare if it occurs in at most `rare_documents` of
    the texts in oversized buckets.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_registers: int = 5
    block_documents: int = 128
    rare_documents: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_registers <= hyperminhash.BUCKETS:
            raise InputError(
                f"The bands must use 1 to {hyperminhash.BUCKETS} registers."
            )
        if not 0 < self.threshold <= 1:
            raise InputError("The threshold must be above 0 and at most 1.")

    @property
    def exact_threshold(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that ties compare exactly."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    The component id is the smallest id in the connected component, and only that document is kept.
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    one shingle, and long texts are not truncated. The similarity threshold is inclusive.

    Null and empty texts never match. Rows are deduplicated by id, keeping the text that sorts last.
    Rows with a null id cannot match: each is kept, with a null component. Empty input returns no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    sketch_udf = row_udf(
        partial(_sketch_text, settings), "struct<n_shingles: bigint, registers: binary>"
    )
    with work_tables(spark, "near-duplicates") as store:
        sketches = texts.select(
            "doc_id", text_digest().alias("digest"), sketch_udf(utf8()).alias("it")
        )
        sketches = store(sketches.select("doc_id", "digest", "it.*"))
        representatives = store(
            sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("doc_id", "n_shingles", "registers")
                )
            )
        )
        roots = _cluster_texts(representatives.drop("digest"), texts, settings, store)
        digest_components = _with_component(representatives, roots).select(
            "digest", "component"
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        groups = sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return get_scratch_location(spark, "duplicate-groups").write_table(groups)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row, with all columns, for each document that `near_duplicate_groups` keeps."""
    groups = near_duplicate_groups(docs, settings)
    return exclude_ids(deduplicate_by_id(docs), groups.filter(~col("kept")))


def _cluster_texts(
    sketches: DataFrame, texts: DataFrame, settings: NearDuplicateSettings, store: Store
) -> DataFrame:
    """Cluster distinct texts, returning the same schema as `connected_components`."""
    members = store(_shared_buckets(sketches, settings, store))
    candidate_ids = store(members.select("doc_id").distinct())
    sketches = store(keep_ids(sketches, candidate_ids))
    texts = store(keep_ids(texts, candidate_ids).select("doc_id", utf8().alias("text")))

    def find_edges(tiles: DataFrame) -> DataFrame:
        find_pairs = partial(_find_candidate_pairs, settings)
        verify_pairs = partial(_verify_candidate_pairs, settings)
        candidates = map_groups(
            tiles.join(sketches, "doc_id"),
            _TILE_KEYS,
            find_pairs,
            _CANDIDATES_SCHEMA,
            ["doc_id"],
        )
        return map_groups(
            candidates.join(texts, "doc_id"),
            _TILE_KEYS,
            verify_pairs,
            "node long, root long",
        )

    block_size = settings.block_documents
    oversized = members.filter(col("size") > block_size)
    bucket_rank = row_number().over(Window.partitionBy("doc_id").orderBy(_band()))
    first_pass_members = (
        oversized.withColumn("nth", bucket_rank)
        .filter(col("nth") <= _EARLY_BUCKETS)
        .drop("nth")
    )
    tiles = _single_block_tiles(
        members.filter(col("size") <= block_size).union(first_pass_members), block_size
    )
    roots = connected_components(find_edges(tiles), store)
    if oversized.isEmpty():
        return roots
    postings = store(_rare_shingle_postings(keep_ids(texts, oversized), settings))
    eligible = store(
        _with_component(_prune_by_rare_shingles(oversized, postings, settings), roots)
    )
    tiles = _block_pair_tiles(eligible, block_size, store).union(
        _unresolved_tiles(_build_tiles(postings, lit(0)), roots)
    )
    new_edges = store(find_edges(tiles))
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), store)
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _shared_buckets(
    sketches: DataFrame, settings: NearDuplicateSettings, store: Store
) -> DataFrame:
    """Return members of multi-document buckets, with bucket size, min id and min shingle count."""
    band_keys_udf = row_udf(
        lambda sketch: _band_keys(settings, _decode_registers([sketch]))[0],
        "array<bigint>",
    )
    bucket = explode_outer(band_keys_udf("registers")).alias("bucket")
    members = sketches.select("doc_id", "n_shingles", bucket)
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("head"),
        F.min("n_shingles").alias("shortest"),
    )
    return members.join(store(bucket_stats.filter(col("size") > 1)), "bucket")


def _rare_shingle_postings(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each distinct posting list (``ids``) of rare shingles, with its shingle ``count``."""
    max_doc_freq = settings.rare_documents
    partial_postings = map_rows(
        texts, partial(_shingle_postings, settings), _POSTINGS_SCHEMA
    )
    # Cap the rows per shingle to avoid skew: max_doc_freq + 1 is enough to prove it is not rare.
    partial_postings = top_k(
        partial_postings, ["texts"], max_doc_freq + 1, per=["shingle"]
    )
    ids = sort_array(flatten(collect_list("ids"))).alias("ids")
    postings = partial_postings.groupBy("shingle").agg(
        ids, F.sum("texts").alias("texts")
    )
    return postings.filter(col("texts") <= max_doc_freq).groupBy("ids").count()


def _prune_by_rare_shingles(
    members: DataFrame, postings: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep members that could reach the threshold with a text sharing none of their rare shingles.

    Those shingles count towards the union but not the intersection, which gives an upper bound on
    the Jaccard similarity.
    """
    doc_postings = postings.select(explode("ids").alias("doc_id"), "count")
    rare_counts = doc_postings.groupBy("doc_id").agg(F.sum("count").alias("rare"))
    max_intersection = col("n_shingles") - zeroifnull("rare")
    min_union = greatest("n_shingles", col("shortest") + zeroifnull("rare"))
    numerator, denominator = settings.exact_threshold
    can_match = denominator * max_intersection >= numerator * min_union
    return (
        members.join(rare_counts, "doc_id", "left")
        .filter(can_match)
        .select("bucket", "doc_id")
    )


def _single_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per block, adding the bucket's smallest id to each to connect the blocks."""
    ids = sort_array(array_union(collect_list("doc_id"), array("head")))
    blocks = members.groupBy(
        "bucket", "head", _block_no(ceil(col("size") / block_size))
    ).agg(ids.alias("ids"))
    # Near-duplicates collide in many bands, so deduplicate identical blocks to their first band.
    return _build_tiles(
        blocks.groupBy("ids").agg(F.min(_band()).alias("band")), col("band")
    )


def _build_tiles(groups: DataFrame, band: Column) -> DataFrame:
    """Build a tile for each set of ``ids``, covering pairs with no matching band before `band`."""
    multi_doc_groups = groups.filter(size("ids") > 1)
    tiles = multi_doc_groups.select(
        band.alias("band"), xxhash64("ids").alias("tile"), "ids"
    )
    return tiles.select(*_TILE_KEYS, explode("ids").alias("doc_id")).withColumns(
        {"component": col("doc_id"), "side": lit(0)}
    )


def _unresolved_tiles(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the tiles whose members still span multiple components."""
    members = _with_component(tiles.drop("component"), roots)
    tile_window = Window.partitionBy(*_TILE_KEYS)
    spans_components = F.min("component").over(tile_window) < F.max("component").over(
        tile_window
    )
    return (
        members.withColumn("is_mixed", spans_components)
        .filter("is_mixed")
        .select(*tiles.columns)
    )


def _block_pair_tiles(members: DataFrame, block_size: int, store: Store) -> DataFrame:
    """Build tiles pairing each member outside a bucket's largest component with all other members.

    Members outside the largest component fill the first ``outer`` blocks, and the component fills
    the remaining ``inner`` blocks. A bucket with a single component produces no tiles.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    block_layout = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("outer"),
        ceil(F.max("count") / block_size).alias("inner"),
    )
    n_outer, n_inner, own_block, other_block = map(
        col, ("outer", "inner", "own", "other")
    )
    is_outside_largest = col("component") != col("largest")
    last_block = when(is_outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
    return (
        members.join(store(block_layout.filter(n_outer > 0)), "bucket")
        .withColumn(
            "own",
            when(is_outside_largest, _block_no(n_outer)).otherwise(
                n_outer + _block_no(n_inner)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .select(
            _band().alias("band"),
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            "doc_id",
            "component",
            signum(own_block - other_block).cast("int").alias("side"),
        )
    )


def _band() -> Column:
    return col("bucket").bitwiseAND(255).cast("int")


def _block_no(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _sketch_text(settings: NearDuplicateSettings, text: bytes) -> tuple[int, bytes]:
    shingles = np.sort(ngram_hashes(word_hashes(text), settings.shingle_words))
    n_duplicates = np.count_nonzero(shingles[1:] == shingles[:-1])
    return len(shingles) - n_duplicates, hyperminhash.sketch(shingles).tobytes()


def _shingle_postings(
    settings: NearDuplicateSettings, rows: Iterator[Record]
) -> Iterator[tuple]:
    """Yield each distinct shingle per batch with its document frequency and, if rare, doc ids."""
    for batch in batched(rows, settings.block_documents):
        doc_hashes = (
            ngram_hashes(word_hashes(row["text"]), settings.shingle_words)
            for row in batch
        )
        shingle_sets = [np.unique(hashes.view(np.int64)) for hashes in doc_hashes]
        shingles = np.concatenate(shingle_sets)
        ids = np.repeat([row["doc_id"] for row in batch], list(map(len, shingle_sets)))[
            shingles.argsort()
        ]
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        for shingle, count, end in zip(
            unique_shingles, counts, counts.cumsum(), strict=True
        ):
            is_rare = count <= settings.rare_documents
            yield shingle, count, ids[end - count : end].tolist() if is_rare else None


def _decode_registers(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(
        -1, hyperminhash.BUCKETS
    )


def _band_keys(settings: NearDuplicateSettings, registers: np.ndarray) -> np.ndarray:
    return hyperminhash.band_keys(registers, settings.bands, settings.band_registers)


def _find_candidate_pairs(
    settings: NearDuplicateSettings, tile: Iterator[Record]
) -> Iterator[tuple]:
    """Yield each tile member in a candidate pair, along with its higher-id candidates.

    ``side`` is 0 in a single-block tile. In a two-block tile it is -1 or 1, and only cross-block
    pairs are compared.
    """
    rows = list(tile)
    ids, components, sides, sizes = (
        np.array([row[name] for row in rows])
        for name in ("doc_id", "component", "side", "n_shingles")
    )
    registers = _decode_registers([row["registers"] for row in rows])
    should_compare = (sides[:, None] == -sides) & (components[:, None] != components)
    left, right = np.nonzero(should_compare & (ids[:, None] < ids))
    earlier_keys = _band_keys(settings, registers)[:, : rows[0]["band"]]
    is_first_match = (earlier_keys[left] != earlier_keys[right]).all(axis=1)
    left = left[is_first_match]
    right = right[is_first_match]
    is_candidate = hyperminhash.may_reach_threshold(
        settings.threshold, registers, sizes, left, right
    )
    left = left[is_candidate]
    right = right[is_candidate]
    for index in np.union1d(left, right):
        row, candidate_ids = rows[index], ids[right[left == index]]
        yield row["band"], row["tile"], row["doc_id"], row["component"], candidate_ids


def _verify_candidate_pairs(
    settings: NearDuplicateSettings, tile: Iterator[Record]
) -> Iterator[tuple[int, int]]:
    """Verify candidates by exact Jaccard similarity and merge their components with union-find.

    Returns an edge from each merged component to the smallest component id it is connected to.
    """
    rows_by_id = {row["doc_id"]: row for row in tile}
    numerator, denominator = settings.exact_threshold
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    parents: dict[int, int] = {}

    @cache
    def encode_shingles(doc_id: int) -> np.ndarray:
        words = split_words(rows_by_id[doc_id]["text"])
        ngrams = zip(
            *(
                words[offset:]
                for offset in range(min(settings.shingle_words, len(words)))
            )
        )
        return np.array(
            [shingle_ids.setdefault(ngram, len(shingle_ids)) for ngram in set(ngrams)],
            np.int32,
        )

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for doc_id, row in rows_by_id.items():
        for candidate_id in row["partners"]:
            min_root, max_root = sorted(
                (
                    find_root(row["component"]),
                    find_root(rows_by_id[candidate_id]["component"]),
                )
            )
            if min_root != max_root:
                left = encode_shingles(doc_id)
                right = encode_shingles(candidate_id)
                intersection_size = len(np.intersect1d(left, right, assume_unique=True))
                if denominator * intersection_size >= numerator * (
                    len(left) + len(right) - intersection_size
                ):
                    parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
