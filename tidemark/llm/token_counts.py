"""Exact token counts of a SentencePiece model, one lookup per word.

No piece of the vocabulary holds a space mark behind another character, so no
merge ever joins a word to the space that follows it.  A text can therefore be
cut before every run of spaces, and its tokens are those of the parts.  Parts
that are vocabulary entries and are known to stay whole count as one; every
other part is merged by the model once and then remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.remembered import text_lists
from tidemark.llm.tables import documents

PIECES_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
#: Characters of all parts that a worker remembers; then it starts afresh.
REMEMBERED = 8_000_000
#: Longer parts hardly come again and are not remembered.
LONGEST_REMEMBERED = 100

_SPACE = "▁"
_PART = re.compile(r"[ ▁]*[^ ▁]+|[ ▁]+")


def whole_words(model) -> list[str]:
    """Vocabulary entries of one space and a word that the model leaves in one
    token, without their space mark.

    Raises if the vocabulary has a piece that could join two parts, or if the
    model rewrites texts before it splits them.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that reach across spaces")
    if model.encode("a  b ", out_type=str) != [*model.encode("a", out_type=str), *model.encode(" b", out_type=str), _SPACE]:
        raise ValueError("the model does not keep spaces as they are")
    words = [piece[1:] for piece in pieces if piece.startswith(_SPACE) and piece[1:] and _SPACE not in piece[1:]]
    return [word for word, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1]


class PartCounts(dict):
    """Tokens of a part of a text, by the part with its leading spaces."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.whole = {f" {word}": 1 for word in whole_words(self.model)}
        self.size = 0
        super().__init__(self.whole)

    def __missing__(self, part: str) -> int:
        # The model puts a space in front by itself, except of an empty text.
        count = len(self.model.encode(part[1:], num_threads=1)) if len(part) > 1 else 1
        if len(part) <= LONGEST_REMEMBERED:
            if self.size > REMEMBERED:
                self.clear()
                self.update(self.whole)
                self.size = 0
            self[part] = count
            self.size += len(part)
        return count

    def text(self, text: str) -> int:
        return sum(map(self.__getitem__, _PART.findall(f" {text}"))) if text else 0


@lru_cache(maxsize=1)
def _part_counts(model_file: str) -> PartCounts:
    """One memory for all tasks of a Python worker."""
    return PartCounts(model_file)


def with_token_counts(docs: DataFrame, model_file: str, text_column: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in a column ``into``,
    without begin or end marks; 0 for NULL and empty texts."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _part_counts(model_file)
        for batch in batches:
            yield pa.array([counts.text(text) for texts in text_lists(batch) for text in texts], pa.int64())

    return docs.withColumn(into, count.asNondeterministic()(F.col(text_column)))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_counts(docs, model_file).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
