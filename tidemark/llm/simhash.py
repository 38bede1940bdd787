"""Near-duplicate documents by SimHash: fingerprints of 64 bits, linked when
they differ in few bits.

- Fingerprints are cut into blocks of bits.  Two that differ in ``distance``
  bits agree on all but that many blocks, so each fingerprint is filed under
  every choice of so many agreeing blocks, and only fingerprints filed together
  are compared.
- Documents with one fingerprint are one node, so copies are never compared.
- A key with more than CROWDED fingerprints holds one large cluster rather than
  chance meetings, and comparing all pairs would take the square of its size.
  Its fingerprints are filed under every number within half the distance
  instead.  Two fingerprints are close exactly if such balls meet, so each meeting point
  only ties its members to the first of them.  No fingerprint is ever compared
  with more than CROWDED others of a key, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import documents, saved

BITS = 64
#: The seed of Spark's ``xxhash64``.
SEED = 42
#: Fingerprints under one key that are still compared with each other.
CROWDED = 2_000
#: Fingerprints that chance may bring together under a key.
CHANCE = 8
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: each bit is what most hashes of its runs of
    words have there.  0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(len(words) - shingle_words + 1, 1)
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(starts[:runs].tolist(), last.tolist(), strict=True)), ">u8", runs
    )
    ones = [np.bincount(column, minlength=256) @ _BYTE_BITS for column in hashes.view(np.uint8).reshape(runs, 8).T]
    return int.from_bytes(np.packbits(np.concatenate(ones) * 2 > runs).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """SimHash of a text as a long, over its runs of ``shingle_words`` words.

    Words lie between ASCII white space, A-Z counting as a-z; a text with fewer
    words is one run.  A text without words, or NULL, has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def sign(texts: pa.Array) -> pa.Array:
        found = np.fromiter(
            (fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts), np.uint64, len(texts)
        )
        return pa.array(found.view(np.int64))

    return sign.asNondeterministic()(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(blocks: int, distance: int) -> list[int]:
    """The bits on which close fingerprints may agree: every choice of all but
    ``distance`` of the blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [_signed(sum(chosen)) for chosen in combinations(masks, blocks - distance)]


def blocks_for(fingerprints: int, distance: int) -> int:
    """Blocks to cut into, so that few of so many fingerprints meet by chance:
    more blocks make longer keys, and more of them."""
    blocks = distance + 2
    while fingerprints > CHANCE * 2 ** (BITS * (blocks - distance) / blocks) and blocks < 2 * distance + 2:
        blocks += 1
    return blocks


def _ball(radius: int) -> np.ndarray:
    """Every number with at most ``radius`` bits set."""
    chosen = (bits for n in range(radius + 1) for bits in combinations(range(BITS), n))
    return np.array([_signed(sum(1 << b for b in bits)) for bits in chosen])


def _around(nodes: DataFrame, radius: int) -> DataFrame:
    """(id, middle) for every number within ``radius`` bits of a fingerprint."""
    flipped = nodes.select("id", "fingerprint", F.explode(F.lit(_ball(radius))).alias("flip"))
    return flipped.select("id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))


def close_pairs(nodes: DataFrame, distance: int, blocks: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between ``nodes`` (id, fingerprint), whose fingerprints
    differ from each other: enough links for every two nodes within
    ``distance`` bits to be connected, and none between others."""
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(block_masks(blocks, distance))
    ]))
    filed = nodes.select("id", "fingerprint", keys.alias("_key")).select("id", "fingerprint", "_key.*")
    met = filed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(filed.join(met, ["choice", "key"]))

    few = members.where(F.col("n") <= crowded).select("choice", "key", "id", "fingerprint")
    a, b = few.toDF("choice", "key", "a", "left"), few.toDF("choice", "key", "b", "right")
    differing = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    compared = a.join(b, ["choice", "key"]).where((F.col("a") < F.col("b")) & (differing <= distance)).select("a", "b")

    crowd = saved(members.where(F.col("n") > crowded).select("id", "fingerprint").distinct())
    if crowd.isEmpty():
        return compared.distinct()
    # Both balls reach some number between two close fingerprints, and the wider
    # one holds what the narrower one does, so both get tied to its first node.
    first = _around(crowd, distance // 2).groupBy("middle").agg(F.min("id").alias("a"))
    tied = _around(crowd, distance - distance // 2).join(first, "middle").where("a != id").select("a", F.col("id").alias("b"))
    return compared.unionByName(tied).distinct()


def simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    distance: int = 3,
    blocks: int | None = None,
    crowded: int = CROWDED,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to.  Documents without
    words all have the fingerprint 0, and are linked like any others.  A row
    without an id is linked too but never names a group; its group is NULL if
    no member has an id.  Rows that repeat an id keep their own fingerprints,
    and link these.  Other columns are left aside.
    """
    signed = saved(docs.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    ))
    nodes = saved(signed.groupBy("fingerprint").agg(F.min("id").alias("name")))
    pairs = close_pairs(
        nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), distance, blocks or blocks_for(nodes.count(), distance), crowded
    )
    linked = saved(nodes.join(connected_components(pairs).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"))
    names = linked.where("component is not null").groupBy("component").agg(F.min("name").alias("component_id"))
    groups = linked.join(names, "component", "left").select("fingerprint", F.coalesce("component_id", "name").alias("component_id"))
    return signed.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by fingerprints of runs of four words, linked at
    four differing bits or fewer."""
    groups = simhash_groups(documents(spark, data_dir), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
