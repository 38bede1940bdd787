"""Near-duplicate documents: MinHash bands propose pairs, odd sketches screen
them, and the full shingle sets decide.

A document is the set of its runs of ``shingle_words`` words.  Two documents
are linked when their sets overlap by ``similarity`` (Jaccard) or more, and
the smallest id that links lead to names the group.

- BANDS * ROWS independent minima are taken of each set.  Documents that
  share a whole band are candidates: at a similarity of 0.8 a pair is missed
  with a probability of about 1e-7.
- The same minima are folded into a bitmap by parity, an odd sketch.  The
  number of bits in which two sketches differ tells how many minima differ,
  very precisely for similar sets, so unlike pairs are dropped before any
  text is moved.
- Equal sets are one node.  In each band every member is first compared with
  one leader, the member that shares most with others; that ties groups of
  copies together with one comparison per member.
- Only members that are then still in different groups are compared with each
  other, by sketches of many more minima.  No pair leaves that comparison
  unless its sketches are as close as those of linked documents.  Its time
  still grows with the square of the members of a band that are alike but not
  linked; five minima per band keep these few.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import documents, free_shuffles, saved
from tidemark.llm.words import BETWEEN_SPACES, Words, mix, sequence_hashes, split_words, text_chunks

ROWS = 5
BANDS = 40
#: Minima folded into a sketch, and its bits: for pairs with a leader, and for
#: pairs of the rest.
COARSE = (ROWS * BANDS, 512)
FINE = (1_000, 2_048)
#: Ids sent to all tasks at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_SEEDS = mix(np.arange(1, 2 * max(COARSE[0], FINE[0]) + 1, dtype=np.uint64)) >> np.uint64(32)
_FLIPS = _SEEDS[::2].astype(np.uint32)
_FACTORS = _SEEDS[1::2].astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end, and where each text's
    begin.  A text of fewer than ``length`` words is one shingle."""
    runs = sequence_hashes(words.hashes, length)
    sets, sizes = [], np.zeros(len(words.first), dtype=np.int64)
    for i, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if end - begin >= length:
            own = np.sort(runs[begin:end - length + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            own = sequence_hashes(words.hashes[begin:end], max(end - begin, 1))
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def _minima(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """One row per hash function, one column per set; no set is empty."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((count, len(first) - 1), dtype=np.uint32)
    for i in range(count):
        out[i] = np.minimum.reduceat((keys ^ _FLIPS[i]) * _FACTORS[i], first[:-1])
    return out


def _bands(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], minima.shape[1], axis=1)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[i::ROWS])
    return keys.T


def _odd_sketches(minima: np.ndarray, bits: int) -> np.ndarray:
    """Bit b of a set's sketch tells whether an odd number of its minima fall
    on b; as 64-bit words."""
    place = mix((np.arange(len(minima), dtype=np.uint64)[:, None] << np.uint64(32)) | minima) % np.uint64(bits)
    sets = minima.shape[1]
    flat = place.astype(np.int64) + np.arange(sets) * bits
    odd = (np.bincount(flat.ravel(), minlength=sets * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(sets, bits), axis=1).view(np.int64)


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """A list per text: the rows of ``values`` in turn where ``filled``."""
    lengths = np.where(filled, values.shape[1], 0)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def signature(text: Column, shingle_words: int) -> Column:
    """Size, digest, bands and odd sketch of a text's shingle set; a text
    without words has size 0, no digest and empty lists."""

    @F.arrow_udf("n_shingles long, digest binary, bands array<long>, sketch array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, filled, bands, sketches = [], [], [], [], []
        for data, offsets in text_chunks(texts):
            sets, first = shingle_sets(split_words(data, offsets, BETWEEN_SPACES), shingle_words)
            size = np.diff(first)
            full = size > 0
            sizes.append(size)
            filled.append(full)
            digests += [
                hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)
            ]
            if full.any():
                minima = _minima(sets, np.concatenate((first[:-1][full], first[-1:])), COARSE[0])
                bands.append(_bands(minima).view(np.int64))
                sketches.append(_odd_sketches(minima, COARSE[1]))
        full = np.concatenate(filled or [np.zeros(0, dtype=bool)])
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(sizes or [np.zeros(0, dtype=np.int64)])),
                pa.array(digests, type=pa.binary()),
                _lists(np.concatenate(bands or [np.zeros((0, BANDS), np.int64)]), full),
                _lists(np.concatenate(sketches or [np.zeros((0, COARSE[1] // 64), np.int64)]), full),
            ],
            names=["n_shingles", "digest", "bands", "sketch"],
        )

    return sign.asNondeterministic()(text)


def fine_sketch(text: Column, shingle_words: int) -> Column:
    """Odd sketch of a text's shingle set for close comparison; empty for a
    text without words."""

    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        out, filled = [np.zeros((0, FINE[1] // 64), np.int64)], [np.zeros(0, dtype=bool)]
        for data, offsets in text_chunks(texts):
            sets, first = shingle_sets(split_words(data, offsets, BETWEEN_SPACES), shingle_words)
            filled.append(np.diff(first) > 0)
            if len(sets):
                starts = np.concatenate((first[:-1][filled[-1]], first[-1:]))
                out.append(_odd_sketches(_minima(sets, starts, FINE[0]), FINE[1]))
        return _lists(np.concatenate(out), np.concatenate(filled))

    return sketch.asNondeterministic()(text)


def most_differing_bits(similarity: float, minima: int, bits: int) -> int:
    """Bits in which two sketches of sets this similar differ at most.

    Each of the minima differs with probability 1 - similarity and then flips
    two bits, of which some fall together.  The bound lies five standard
    deviations above the mean.
    """
    miss = 1 - similarity
    flips = 2 * (minima * miss + 5 * math.sqrt(minima * miss * similarity))
    return math.ceil(bits / 2 * (1 - math.exp(-2 * flips / bits)))


def _alike(a: list[Column], b: list[Column], similarity: float, kind: tuple[int, int]) -> Column:
    """Whether two sketches, given by their words, are as close as those of
    linked documents."""
    bits = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)]
    return sum(bits[1:], bits[0]) <= most_differing_bits(similarity, *kind)


def _overlap(a: Column, b: Column, shingle_words: int) -> Column:
    """Size of the intersection and of the union of two texts' shingle sets."""

    def sets(texts: pa.Array):
        for data, offsets in text_chunks(texts):
            shingles, first = shingle_sets(split_words(data, offsets, BETWEEN_SPACES), shingle_words)
            yield from np.split(shingles, first[1:-1])

    @F.arrow_udf("common long, either long")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        common, either = [], []
        for x, y in zip(sets(left), sets(right), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            common.append(both)
            either.append(len(x) + len(y) - both)
        return pa.StructArray.from_arrays(
            [pa.array(common, pa.int64()), pa.array(either, pa.int64())], names=["common", "either"]
        )

    return overlap.asNondeterministic()(a, b)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of these ids.  Few ids go to the texts,
    so that only the texts wanted are moved."""
    ids = saved(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _links(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    pairs = saved(pairs)
    wanted = _texts_of(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))), texts)
    compared = pairs.join(wanted.toDF("b", "text_b"), "b").join(wanted.toDF("a", "text_a"), "a")
    percent = round(100 * similarity)
    links = saved(
        compared.select("a", "b", _overlap(F.col("text_a"), F.col("text_b"), shingle_words).alias("sets"))
        .where(F.col("sets.common") * 100 >= F.col("sets.either") * percent)
        .select("a", "b")
        .distinct()
    )
    free_shuffles(links.sparkSession)
    return links


def _leader_pairs(members: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Each member of a band with the band's leader, if their sketches are alike."""
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    leaders = members.join(reach, "id").groupBy("band").agg(F.max(F.struct("reach", "id"))["id"].alias("leader"))
    sketches = nodes.select("id", "sketch")
    return (
        members.join(leaders, "band").where("id != leader")
        .select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
        .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        .where(_alike(*([F.col(c)[i] for i in range(COARSE[1] // 64)] for c in ("sketch_a", "sketch_b")), similarity, COARSE))
        .select("a", "b")
    )


def _pairs_across(members: DataFrame, groups: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Pairs that share a band, are in different groups and have like sketches;
    each comes from the first band it shares."""
    grouped = (
        members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = saved(grouped.join(mixed.select("band"), "band"))
    sketches = _texts_of(apart.select("id"), texts).select("id", fine_sketch(F.col("text"), shingle_words).alias("sketch"))
    own = apart.groupBy("id").agg(F.collect_set("band").alias("bands"))  # BANDS at most
    # A column per word keeps the comparison short enough for the JVM to compile.
    words = [f"word{i}" for i in range(FINE[1] // 64)]
    details = saved(
        sketches.where(F.size("sketch") > 0).dropDuplicates(["id"]).join(own, "id")
        .select("id", "bands", *(F.coalesce(F.col("sketch")[i], F.lit(0)).alias(c) for i, c in enumerate(words)))
    )
    apart = apart.join(details, "id")
    a, b = (apart.toDF(*(c if c == "band" else f"{c}_{side}" for c in apart.columns)) for side in "ab")
    shared_before = F.exists("bands_a", lambda x: (x < F.col("band")) & F.array_contains("bands_b", x))
    return (
        a.join(b, "band")
        .where(F.col("component_a") < F.col("component_b"))
        .where(_alike(*([F.col(f"{c}_{side}") for c in words] for side in "ab"), similarity, FINE))
        .where(~shared_before)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words lie between ASCII white space, A-Z counting as a-z.  A document
    without words, or without an id, is linked with nothing and names itself.
    Rows that repeat an id are one document: they share its links.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = saved(
        texts.select("id", signature(F.col("text"), shingle_words).alias("s")).select("id", "s.*")
    )
    # Equal sets are one node, named by the smallest id.
    named = signed.where("id is not null and n_shingles > 0")
    nodes = saved(
        named.groupBy("digest").agg(F.min(F.struct("id", "bands", "sketch")).alias("n")).select("digest", "n.*")
    )
    in_bands = nodes.select("id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(in_bands.join(shared, "band"))
    ties = _links(_leader_pairs(members, nodes, similarity), texts, shingle_words, similarity)
    groups = saved(connected_components(ties))
    more = _links(_pairs_across(members, groups, texts, shingle_words, similarity), texts, shingle_words, similarity)
    if not more.isEmpty():
        groups = connected_components(ties.unionByName(more))

    same_set = named.select("id", "digest").distinct().join(nodes.select("digest", F.col("id").alias("node")), "digest")
    by_id = (
        same_set.join(groups, "node", "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component"))
    )
    return signed.join(by_id, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal text, on runs of four words."""
    groups = near_duplicate_groups(documents(spark, data_dir), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
