"""Language identification by unigrams over word pieces, summed over all
segmentations.

The pieces are a fixed public vocabulary; only their probabilities are
learned, one set per language.  A word can be cut into pieces in many ways,
and its probability is the sum over all of them, which the forward algorithm
takes in one pass over the word.  A text is the product of its words.

Words are scored in groups of equal length, each step for a whole group, and
each Python worker remembers the words it has scored.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.remembered import Numbered, text_lists
from tidemark.llm.tables import documents, saved
from tidemark.llm.words import mix

#: Rows per language from which the probabilities are learned, about.
TRAINING_ROWS = 1_000
#: Times the probabilities are refined.
ROUNDS = 3
#: Longer runs of letters are scored in parts of this many.
LONGEST_WORD = 32
#: Words that a worker remembers; then it starts afresh.
REMEMBERED = 1_000_000
#: What an unseen piece, or a letter outside the vocabulary, counts for.
RARE = 1e-8
UNKNOWN = "und"
PIECES_FILE = "piece_bpe_32k.model"

#: Letters and the few signs, like superscript digits, that are numbers
#: without being digits.
_WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
_START = "▁"


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case; none if the text has no letter."""
    words = _WORD.findall(text.lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1))


@lru_cache(maxsize=1)
def letter_pieces(model_file: str) -> np.ndarray:
    """Hashes of the vocabulary's pieces of letters, in lower case, sorted."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    by_length: dict[int, set[str]] = {}
    for text in pieces:
        if text.removeprefix(_START).isalpha() or text == _START:
            by_length.setdefault(len(text), set()).add(text)
    out = []
    for texts in by_length.values():
        hashes = np.zeros(len(texts), dtype=np.uint64)
        for codes in _codes(list(texts)).T:
            hashes = _extend(hashes, codes)
        out.append(hashes)
    return np.sort(np.concatenate(out))


class PieceModel:
    """Piece probabilities, a row per piece and a column per language."""

    LONGEST_PIECE = 16

    def __init__(self, pieces: np.ndarray, languages: list[str], chances: np.ndarray | None = None) -> None:
        self.pieces, self.languages = pieces, languages
        self.chances = np.full((len(pieces), len(languages)), 1 / len(pieces)) if chances is None else chances
        self.among = np.zeros(1 << 20, dtype=bool)
        self.among[pieces >> np.uint64(44)] = True

    def _matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(begin, end, words, pieces): the words in which a piece stands
        there, in order of ``begin``.  A letter outside the vocabulary comes
        as piece -1."""
        length = codes.shape[1]
        for begin in range(length):
            hashes = np.zeros(len(codes), dtype=np.uint64)
            for end in range(begin + 1, min(length, begin + self.LONGEST_PIECE) + 1):
                hashes = _extend(hashes, codes[:, end - 1])
                words = np.flatnonzero(self.among[hashes >> np.uint64(44)])
                found = np.minimum(np.searchsorted(self.pieces, hashes[words]), len(self.pieces) - 1)
                right = self.pieces[found] == hashes[words]
                words, found = words[right], found[right]
                if end == begin + 1 and len(words) < len(codes):
                    every = np.full(len(codes), -1)
                    every[words] = found
                    words, found = np.arange(len(codes)), every
                yield begin, end, words, found

    def _chance(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(pieces[:, None] < 0, RARE, self.chances[pieces])

    def _forward(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each word's first n letters, over all ways to cut them."""
        out = np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
        out[0] = 1
        for begin, end, words, pieces in self._matches(codes):
            out[end, words] += out[begin, words] * self._chance(pieces)
        return out

    @staticmethod
    def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and code points of the words of each length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            yield places, _codes([_START + words[i] for i in places.tolist()])

    def scores(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for places, codes in self._by_length(words):
            out[places] = np.log(self._forward(codes)[-1])
        return out

    def piece_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Times each piece is expected in ``words``, of which each language
        has ``counts``."""
        out = np.zeros_like(self.chances)
        for places, codes in self._by_length(words):
            ahead, behind = self._forward(codes), np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
            behind[-1] = counts[places] / ahead[-1]
            for begin, end, who, pieces in reversed(list(self._matches(codes))):
                share = self._chance(pieces) * behind[end, who]
                behind[begin, who] += share
                known = pieces >= 0
                share = (share * ahead[begin, who])[known]
                for k in range(len(self.languages)):
                    out[:, k] += np.bincount(pieces[known], share[:, k], len(out))
        return out


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """(word, counts): how often each language has the word."""
    place = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, language in zip(batch["text"], batch["lang"], strict=True):
                seen.setdefault(language.as_py(), Counter()).update(words_of(text.as_py()))
            for language, words in seen.items():
                yield pa.record_batch(
                    {"word": list(words), "language": [place[language]] * len(words), "n": list(words.values())},
                    schema=pa.schema([("word", pa.string()), ("language", pa.int32()), ("n", pa.int64())]),
                )

    rows = labelled.select("text", "lang").mapInArrow(count, "word string, language int, n long")
    sums = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).cast("double") for i in range(len(languages))]
    return rows.groupBy("word").agg(F.array(*sums).alias("counts"))


def learn_languages(labelled: DataFrame, pieces_file: str) -> PieceModel:
    """Piece probabilities of every language in ``labelled`` (doc_id, text,
    lang).

    They come from about TRAINING_ROWS rows of each language, chosen by a hash
    of the id, and are refined by expectation and maximisation: count the
    pieces expected in every word, and divide by the sum.  The driver holds
    one number per piece and language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    model = PieceModel(letter_pieces(pieces_file), sorted(rows))
    if not rows:
        return model
    parts = 1 << 20
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(int(parts * TRAINING_ROWS / n) + 1)) for k, n in rows.items()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(parts)) < share[F.col("lang")])
    spark = labelled.sparkSession
    words = saved(_word_counts(chosen, model.languages).repartition(spark.sparkContext.defaultParallelism))
    for _ in range(ROUNDS):
        held = spark.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch], held: Broadcast = held) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(held.value.chances)
            for batch in batches:
                counts = np.array(batch["counts"].to_pylist()).reshape(batch.num_rows, -1)
                total += held.value.piece_counts(batch["word"].to_pylist(), counts)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch({"piece": pa.array(used), "counts": pa.array(list(total[used]), pa.list_(pa.float64()))})

        sums = [F.sum(F.col("counts")[i]) for i in range(len(model.languages))]
        total = np.zeros_like(model.chances)
        for row in words.mapInArrow(expected, "piece long, counts array<double>").groupBy("piece").agg(*sums).collect():
            total[row[0]] = row[1:]
        chances = np.maximum(total / np.maximum(total.sum(axis=0), 1), RARE)
        model = PieceModel(model.pieces, model.languages, chances)
    return model


class Scorer:
    """Scores texts in one worker, each word once."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.numbers, self.known = model, Numbered(), np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and how likely it is."""
        if len(self.numbers) > REMEMBERED:
            self.__init__(self.model)
        words = [words_of(text) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if self.numbers.new:
            self.known = np.concatenate((self.known, self.model.scores(self.numbers.new)))
            self.numbers.new.clear()
        if not self.model.languages or not len(places):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        sums = np.zeros((len(texts), len(self.model.languages)))
        full = sizes > 0
        sums[full] = np.add.reduceat(self.known[places], (np.cumsum(sizes) - sizes)[full])
        best = sums.argmax(axis=1)
        chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return (
            [self.model.languages[i] if some else UNKNOWN for i, some in zip(best.tolist(), full.tolist(), strict=True)],
            np.where(full, chance, 0).tolist(),
        )


def identify_languages(docs: DataFrame, model: PieceModel, text_column: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a column ``into`` of the likeliest language (``name``) and
    its probability among the learned ones (``score``).

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("name string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(held.value)
        for batch in batches:
            names, scores = [], []
            for texts in text_lists(batch):
                found = scorer(texts)
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["name", "score"])

    return docs.withColumn(into, identify.asNondeterministic()(F.col(text_column)))


def predicted_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document.  Two thirds of the documents
    may teach; the rest are held out, to measure the accuracy."""
    docs = documents(spark, data_dir)
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    model = learn_languages(docs.where(part != 1), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        part.eqNullSafe(F.lit(1)).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
