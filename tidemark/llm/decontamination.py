"""Find passages of evaluation benchmarks in training documents.

Every run of ``window_words`` words of a benchmark item is a window; a shorter
item is one window.  The hashes of all windows go to every task.  A task
slides over the hashed words of its documents, looks each position up, and
verifies a hit on the words themselves.  Documents are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import benchmark, documents, free_name, saved
from tidemark.llm.words import ALPHANUMERIC, Words, sequence_hashes, split_words, text_chunks

#: Benchmark windows that go to the tasks at once; more take several passes.
WINDOWS_PER_PASS = 500_000

#: Lower case for A-Z, a space for every byte that is in no word.
_PLAIN = bytes(ord(chr(b).lower()) if b < 0x80 and ALPHANUMERIC[b] else b if ALPHANUMERIC[b] else 32 for b in range(256))

FOUND = "n_words long, hits array<struct<first:long,end:long>>, items array<string>"


def _phrase(words: Words, begin: int, length: int) -> bytes:
    """Words ``begin`` to ``begin + length - 1``, lower-cased, one space apart."""
    span = words.data[words.starts[begin]:words.ends[begin + length - 1]].tobytes()
    return b" ".join(span.translate(_PLAIN).split())


def item_windows(text: Column, window_words: int) -> Column:
    """The distinct windows of a benchmark text, as (length, phrase)."""

    @F.arrow_udf("array<struct<length:int,phrase:binary>>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_chunks(texts):
            words = split_words(data, offsets, ALPHANUMERIC)
            for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                length = min(window_words, end - begin)
                phrases = {_phrase(words, i, length) for i in range(begin, end - length + 1)} if length else ()
                out.append([{"length": length, "phrase": p} for p in phrases])
        return pa.array(out, pa.list_(pa.struct([("length", pa.int32()), ("phrase", pa.binary())])))

    return windows.asNondeterministic()(text)


class WindowSet:
    """Benchmark windows as the tasks use them."""

    def __init__(self, rows) -> None:
        self.items: dict[bytes, list[str]] = {}
        lengths: dict[int, list[bytes]] = {}
        for row in rows:
            phrase = bytes(row.phrase)
            if phrase not in self.items:
                lengths.setdefault(row.length, []).append(phrase)
            self.items.setdefault(phrase, []).extend([] if row.item is None else [row.item])
        self.hashes = {n: np.sort(self._hashes(n, phrases)) for n, phrases in lengths.items()}

    @staticmethod
    def _hashes(length: int, phrases: list[bytes]) -> np.ndarray:
        ends = np.cumsum([0, *map(len, phrases)])
        words = split_words(np.frombuffer(b"".join(phrases), np.uint8), ends, ALPHANUMERIC)
        return sequence_hashes(words.hashes, length)[words.first[:-1]]

    def filters(self) -> dict[int, np.ndarray]:
        """Per window length, the top 20 bits that occur among its hashes."""
        out = {}
        for n, hashes in self.hashes.items():
            out[n] = np.zeros(1 << 20, dtype=bool)
            out[n][hashes >> np.uint64(44)] = True
        return out


def _candidates(words: Words, length: int, hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """First words of the runs whose hash is a window's."""
    runs = sequence_hashes(words.hashes, length)
    begins = np.flatnonzero(among[runs >> np.uint64(44)])
    found = np.searchsorted(hashes, runs[begins])
    begins = begins[hashes[np.minimum(found, len(hashes) - 1)] == runs[begins]]
    text = np.searchsorted(words.first, begins, "right")
    return begins[begins + length <= words.first[text]]


def _scan(windows: Broadcast):
    """Function of (texts, found so far) for an Arrow UDF of type FOUND."""

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        held, among = windows.value, windows.value.filters()
        counts, hits, items, done = [], [], [], 0
        for data, offsets in text_chunks(texts):
            words = split_words(data, offsets, ALPHANUMERIC)
            own: dict[int, tuple[list, set]] = {}
            for length, hashes in held.hashes.items():
                for begin in _candidates(words, length, hashes, among[length]).tolist():
                    names = held.items.get(_phrase(words, begin, length))
                    if names is not None:
                        text = int(np.searchsorted(words.first, begin, "right")) - 1
                        spans, named = own.setdefault(text, ([], set()))
                        spans.append((begin - int(words.first[text]), begin - int(words.first[text]) + length))
                        named.update(names)
            counts.append(words.counts())
            for text in range(len(offsets) - 1):
                spans, named = own.get(text, ((), ()))
                earlier = before[done + text].as_py() if before.type != pa.null() else None
                if earlier:
                    spans = [*spans, *((h["first"], h["end"]) for h in earlier["hits"])]
                    named = {*named, *earlier["items"]}
                hits.append([{"first": a, "end": b} for a, b in _merged(spans)])
                items.append(sorted(named))
            done += len(offsets) - 1
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(counts or [np.zeros(0, dtype=np.int64)])),
                pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                pa.array(items, pa.list_(pa.string())),
            ],
            names=["n_words", "hits", "items"],
        )

    return scan


def _merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_passages(
    docs: DataFrame, items: DataFrame, window_words: int = 10, text_column: str = "text", into: str = "found"
) -> DataFrame:
    """``docs`` with a column ``into``: the number of words of the text
    (``n_words``), the spans of words that lie in an occurrence of a benchmark
    window (``hits``) and the ids, as text, of the items these belong to
    (``items``).

    ``items`` has the columns item_id and text.  Words are runs of ASCII
    letters and digits and non-ASCII characters, A-Z counting as a-z.  A NULL
    text has no words.  An item without an id is found but not named.
    """
    spark = docs.sparkSession
    windows = saved(
        items.select(F.col("item_id").cast("string").alias("item"), F.explode(item_windows(F.col("text"), window_words)).alias("w"))
        .select("item", "w.*").distinct()
    )
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("phrase", "item"), F.lit(passes)) == i)
        scan = F.arrow_udf(_scan(spark.sparkContext.broadcast(WindowSet(part.collect()))), FOUND).asNondeterministic()
        before = F.col(into) if i else F.lit(None).cast(FOUND_TYPE)
        docs = docs.withColumn(into, scan(F.col(text_column), before))
        if i + 1 < passes:
            docs = saved(docs)
    return docs


FOUND_TYPE = f"struct<{FOUND.replace(' long', ':long').replace('hits ', 'hits:').replace('items ', 'items:')}>"


def without_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents that hold no window of any benchmark item, unchanged."""
    into = free_name(docs, "passages")
    return find_passages(docs, items, window_words, into=into).where(F.size(F.col(into).hits) == 0).drop(into)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a
    digest of the items found."""
    found = find_passages(documents(spark, data_dir), benchmark(spark, data_dir))
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h.end - h.first)
    return found.select("doc_id", "found").select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )
