"""Token counts and pieces against the libraries that define them."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from corpus_fixtures import make_docs
from llm.pieces import MODEL, PieceCoder, encode_documents
from llm.token_counts import VOCABULARY, token_counts

TEXTS = ["", " ", "The cat, the CAT's 12345 hats!", "a<|endoftext|>b <|startoftext|>", "\x1c\x1d a\x1fb", "ΑΣ ΣΑΣ İstanbul",
         "é é 日本語 🙂🙂 z", "ab" * 2000, "  two  spaces \n\n\t end ", "x　y", "contentious tokenisation"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(make_docs):
    library = Tokenizer.from_file(folder(VOCABULARY))
    rows = token_counts(make_docs([*TEXTS, None]), folder(VOCABULARY), max_tokens=100).orderBy("doc_id").collect()
    expected = [len(e.ids) for e in library.encode_batch(TEXTS, add_special_tokens=False)] + [0]
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len(t.encode()) for t in TEXTS] + [0]
    assert [r.over_limit for r in rows] == [n > 100 for n in expected]
    assert token_counts(make_docs([]), folder(VOCABULARY)).count() == 0


def test_pieces_equal_the_library_and_restore_texts(make_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=folder(MODEL))
    rows = encode_documents(make_docs([*TEXTS, None]), folder(MODEL)).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [*library.encode(TEXTS), []]
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in rows)
    assert encode_documents(make_docs([]), folder(MODEL)).count() == 0


def test_long_runs_without_spaces_equal_the_library():
    coder, library = PieceCoder(Path(folder(MODEL)).read_bytes()), sentencepiece.SentencePieceProcessor(model_file=folder(MODEL))
    rng = random.Random(6)
    runs = ["7", "0123456789", "日", "日本語の文章", "🙂", "é🙂7a", "-", "="]
    texts = [run * (100_000 // len(run)) for run in runs] + ["".join(rng.choices("0123456789日本語a-", k=50_000)) for _ in range(3)]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == library.encode(text) and coder.decode(ids) == text


def test_words_are_remembered_once_whatever_punctuation_follows():
    coder, library = PieceCoder(Path(folder(MODEL)).read_bytes()), sentencepiece.SentencePieceProcessor(model_file=folder(MODEL))
    text = "tree tree, tree. (tree) tree! tree; tree? дерево дерево, дерево."
    assert coder.encode(text).tolist() == library.encode(text)
    words = [w for w in coder._words if w.strip("▁").isalpha()]
    assert sorted(words) == ["tree", "▁tree", "▁дерево"]


def test_neighbours_are_judged_as_merging_leaves_them():
    coder, library = PieceCoder(Path(folder(MODEL)).read_bytes()), sentencepiece.SentencePieceProcessor(model_file=folder(MODEL))
    begins = [i for i, p in enumerate(coder.pieces) if p.startswith("▁") and p[1:].isalpha()][::97]
    follows = [i for i, p in enumerate(coder.pieces) if p.isalpha()][::53]
    for left in begins:
        for right in follows:
            text = (coder.pieces[left] + coder.pieces[right])[1:]
            assert coder._may_follow(left * len(coder.pieces) + right) == (library.encode(text) == [left, right])


def test_unigram_models_get_the_best_score():
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(folder(MODEL)).read_bytes())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:  # small scores, which single precision tells apart
        piece.score = max(piece.score, -32000) / 1000
    model = proto.SerializeToString()
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    score = lambda ids: sum(proto.pieces[i].score for i in ids)
    for text in TEXTS[:7] + TEXTS[8:]:
        ids = coder.encode(text).tolist()
        assert coder.decode(ids) == text
        assert score(ids) == pytest.approx(score(library.encode(text)), abs=1e-3)
