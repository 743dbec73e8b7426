"""Token files and SentencePiece ids against the tokenizer libraries themselves."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from budgetlens.llm.pieces import PieceCodec
from budgetlens.llm.token_files import PieceEncoder, read_token_files, write_token_files

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(n):
    """Made-up strings of awkward characters."""
    random.seed(7)
    parts = [*"ab Z \n\t\r.,!1'é日", "the", "ing", "    ", "====", "　", "\x1c", "\x00", "<|endoftext|>", "'s", "😀"]
    return ["".join(random.choices(parts, k=random.choice([0, 1, 3, 9, 80]))) for _ in range(n)] + ["a" * 5000, "=" * 999]


def test_piecewise_ids_equal_whole_text_ids():
    texts, plain = random_texts(3000), Tokenizer.from_file(BPE)
    found = PieceEncoder(BPE, "<u4").encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == \
        [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark):
    rows = [(5, "five words are in here"), (1, None), (3, "x" * 20000), (None, "no id"), (3, "again three"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.start, r.doc_id, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist())
                   for r in read_token_files(write_token_files(docs, BPE, 2)).collect())
    assert [f[1] for f in found] == [None, 1, 2, 3, 3, 5]
    assert [f[0] for f in found] == np.cumsum([0, *[f[2] for f in found]])[:-1].tolist()
    plain = Tokenizer.from_file(BPE)
    assert sorted(f[3] for f in found) == sorted([*plain.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows)


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    texts, model, codec = random_texts(3000), SentencePieceProcessor(model_file=PIECES), PieceCodec(PIECES)
    found = codec.encode(texts)
    assert [f.tolist() for f in found] == model.encode(texts)
    assert [codec.decode(f) for f in found] == texts


def test_words_with_marks_and_punctuation():
    pick = random.Random(2)
    texts = [" ".join("".join(pick.choices("aeinrstéèçßÿÀØ×÷'", k=pick.randrange(1, 14))) + pick.choice(["", ",", "...", "?!", "»", "1."])
                      for _ in range(60)) for _ in range(200)]
    plain = Tokenizer.from_file(BPE)
    found = PieceEncoder(BPE, "<u4", remembered=500)
    for lo in range(0, 200, 20):
        assert [np.frombuffer(f, "<u4").tolist() for f in found.encode(texts[lo:lo + 20])] == \
            [plain.encode(t, add_special_tokens=False).ids for t in texts[lo:lo + 20]]


def test_marks_after_a_word_do_not_make_it_new():
    words = ["budget", "straße", "Ministère", "x9"]
    texts = [" ".join(w + mark for w in words) for mark in ("", ",", ".", "!?", "...", "'s", "-")]
    encoder, plain = PieceEncoder(BPE, "<u4"), Tokenizer.from_file(BPE)
    assert [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(texts)] == \
        [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert {p for p in encoder.known if "straße" in p} == {" straße"}


def test_words_of_letters_are_not_split_again(monkeypatch):
    text = "One été Über ÿ ÀÉÎ straße naïve one\nTwo  three A Àx"
    encoder, split = PieceEncoder(BPE, "<u4"), []
    encode = encoder._ids_of_words
    monkeypatch.setattr(encoder, "_ids_of_words", lambda words: split.extend(words) or encode(words))
    found = encoder.encode([text, text + " don't 5"])
    plain = Tokenizer.from_file(BPE)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        plain.encode(t, add_special_tokens=False).ids for t in (text, text + " don't 5")]
    assert set(split) == {"'t", " 5"}
