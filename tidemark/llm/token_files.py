"""Token ids of a corpus as compact files, in the order of the document ids.

Texts are range-partitioned by id, and every task writes its part in stretches
of whole documents.  A stretch is one row: a frequency table, and blocks coded
with it that need nothing else to be decoded.  Each block keeps the states it
starts from, its number of ids and a checksum, so stretches and blocks can be
read in parallel and damage is found.  Spark writes the rows as Parquet.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import new_table_path
from tidemark.llm.range_coder import Table, decode, encode, scaled_frequencies
from tidemark.llm.remembered import Numbered, text_lists
from tidemark.llm.tables import documents

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 19
STRETCH_IDS = 1 << 22
#: Characters of all words that a worker remembers; then it starts afresh.  The
#: words of the texts at hand come on top.
REMEMBERED = 8_000_000

#: Before a space and a word.  The tokenizer splits there in any text.
_WORD = re.compile(r"(?= \S)")
_WIDE_SPACE = re.compile(r" (?:\s|$)")
#: Latin or Cyrillic letters, then ASCII punctuation: the tokenizer splits such a
#: word between the two and nowhere else.
_LETTERS_FIRST = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԣ]+([!-/:-@\[-`{-~]*)")

BLOCKS = "array<struct<n:long,states:binary,words:binary,crc32:long>>"
STRETCH = f"part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, frequencies binary, blocks {BLOCKS}"


class TextEncoder:
    """Ids of whole texts, each word encoded once per worker.

    If the tokenizer is not a plain byte-level one that splits at spaces, or a
    text holds one of its special strings, the text is encoded as a whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.by_word = not parts["normalizer"] and before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.by_word = self.by_word and not any(map(_LETTERS_FIRST.fullmatch, self.special))
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbered()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _words(self, text: str) -> list[str]:
        """The text's words: one that starts with a space is what follows that
        space; any other has a space before it in the text."""
        if not self.by_word or any(token in text for token in self.special):
            return [f" {text}"]
        if _WIDE_SPACE.search(text) or text.startswith(" "):
            return [f" {word}" for word in _WORD.split(text)]
        first, *words = text.split(" ")
        return [f" {first}", *words]

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """Ids of each word.  Most words go straight to the model, as it is known
        where the tokenizer splits them; that takes half the time."""
        found = [_LETTERS_FIRST.fullmatch(word) if self.by_word else None for word in words]
        others = [word for word, match in zip(words, found, strict=True) if not match]
        whole = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        # The model knows bytes by characters of its own; a line end lies between words.
        plain = "\n".join(match[0] for match in found if match)
        line_end = self.as_bytes("\n")[0][0]
        letters = iter(self.as_bytes(plain)[0][0].split(line_end) if plain else ())
        out = []
        for match in found:
            if not match:
                out.append(next(whole).ids)
                continue
            word, after = next(letters), len(match[1])
            tokens = self.merge(word[:-after]) + self.merge(word[-after:]) if after else self.merge(word)
            out.append([token.id for token in tokens])
        return out

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many are each text's."""
        if self.numbers.size > REMEMBERED:
            self._forget()
        words = [self._words(text) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if self.numbers.new:
            plain = [word[1:] if word.startswith(" ") else f" {word}" for word in self.numbers.new]
            new = self._encoded(plain)
            self.numbers.new.clear()
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(new), np.uint32, lengths.sum())))
        lengths = self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[places] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer_file)


def _with_ends(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``ids`` with END_ID behind each document."""
    return np.insert(ids, np.cumsum(lengths), END_ID)


def _stretch(part: int, first: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row of STRETCH; ``first`` ids of the part lie before it."""
    all_ids = np.concatenate(ids)
    frequencies = scaled_frequencies(np.bincount(all_ids)).astype("<u4")
    table, blocks = Table(frequencies), []
    for begin in range(0, len(all_ids), BLOCK_IDS):
        own = all_ids[begin:begin + BLOCK_IDS]
        states, words = encode(own, table)
        blocks.append({"n": len(own), "states": states, "words": words, "crc32": zlib.crc32(own.astype("<u4").tobytes())})
    kind = pa.struct([("n", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "first": pa.array([first], pa.int64()),
            "n_ids": pa.array([len(all_ids)], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
            "frequencies": pa.array([zlib.compress(frequencies.tobytes())], pa.binary()),
            "blocks": pa.array([blocks], pa.list_(kind)),
        }
    )


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all texts, END_ID behind each, to a new folder ``path``.

    NULL counts as empty.  Rows without an id come first; rows that share an
    id stay next to each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0
        for batch in batches:
            names, done = batch["id"].to_pylist(), 0
            for texts in text_lists(batch["text"]):
                own, counts = encoder(texts)
                ids.append(_with_ends(own, counts))
                lengths.append(counts + 1)
                doc_ids += names[done:done + len(texts)]
                done += len(texts)
                size += len(ids[-1])
                if size >= STRETCH_IDS:
                    yield _stretch(part, first, doc_ids, lengths, ids)
                    doc_ids, lengths, ids, first, size = [], [], [], first + size, 0
        if ids:
            yield _stretch(part, first, doc_ids, lengths, ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(parts, "id").sortWithinPartitions("id")
        .mapInArrow(write, STRETCH).write.option("compression", "none").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files: its first
    position in the whole corpus, its number of ids with END_ID, and the ids
    as little-endian 32-bit numbers.  A damaged block fails the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = Table(np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.int64))
                symbols, parts = table.symbols(), []
                for block in row["blocks"]:
                    parts.append(decode(block["states"], block["words"], block["n"], table, symbols).astype("<u4"))
                    if zlib.crc32(parts[-1].tobytes()) != block["crc32"]:
                        raise ValueError(f"checksum of part {row['part']}, after id {row['first']}, is wrong")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = np.concatenate(parts).tobytes()
                offsets = np.concatenate(([0], 4 * ends))
                data = pa.array([ids[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["before"] + row["first"] + ends - lengths),
                        "n_tokens": pa.array(lengths),
                        "ids": data,
                    }
                )

    files = spark.read.schema(STRETCH).parquet(path)
    # One row per part, of which there are as many as the writing job had tasks.
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each
    document lies and the checksum of its ids."""
    path = new_table_path(spark, "tokens")
    write_token_files(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
