"""Workers remember words by their characters, so texts without spaces do not
fill their memory."""

from __future__ import annotations

import os

import pytest

from tidemark.llm import token_counts, token_files

#: Made up for the test: long texts without spaces, and many short words.
TEXTS = ["語" * 50 + chr(0x4E00 + i) * 250 for i in range(60)] + [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(60)]


def test_token_counts_keep_within_their_memory(monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    monkeypatch.setattr(token_counts, "REMEMBERED", 2_000)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES_FILE)
    counts = token_counts.PartCounts(model_file)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in TEXTS:
        assert counts.text(text) == len(model.encode(text))
        kept = counts.keys() - counts.whole.keys()
        assert sum(map(len, kept)) <= 2_000 + token_counts.LONGEST_REMEMBERED


def test_token_files_keep_within_their_memory(monkeypatch):
    pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_files, "REMEMBERED", 2_000)
    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    for text in TEXTS:
        ids, lengths = encoder([text])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert lengths.tolist() == [len(ids)]
        assert sum(map(len, encoder.numbers)) <= 2_000 + 2 * len(text) + 1
