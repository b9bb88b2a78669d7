"""Piece encoding of words of any length: quick, and the same whichever way a word is segmented."""

import os
import random

import pytest

from paddock.llm import piece_lattice
from paddock.llm.piece_lattice import Encoder, Pieces


@pytest.fixture(scope="module")
def pieces():
    return Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("word", ["x" * 20_000, "understanding" * 1_000, "ab é☃" * 2_000, "=" * 999])
def test_long_words_come_back_whole(pieces, word):
    ids, score, others = Encoder(pieces, 3).encode([word])[0]
    assert pieces.decode(ids.tolist()) == word
    scores = [score, *(o["score"] for o in others)]
    assert scores == sorted(scores, reverse=True)


def test_words_get_the_same_pieces_alone_and_together(pieces, monkeypatch):
    rng = random.Random(1)
    words = ["x" * k for k in range(1, 60)] + ["".join(rng.choices("aabxe -☃é", k=rng.randrange(1, 60))) for _ in range(300)]
    together = Encoder(pieces, 3).encode(words)
    monkeypatch.setattr(piece_lattice, "LONG_CHUNK", 0)
    alone = Encoder(pieces, 3).encode(words)
    for one, other in zip(together, alone, strict=True):
        assert one[0].tolist() == other[0].tolist()
        assert one[1] == pytest.approx(other[1]) and [o["score"] for o in one[2]] == pytest.approx([o["score"] for o in other[2]])
