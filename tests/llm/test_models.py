"""Models, encodings and conversations on small made-up rows, odd rows included."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np

from paddock.llm import hidden_markov, page_layouts, piece_lattice
from paddock.llm.hidden_markov import States, score_texts
from paddock.llm.near_vectors import near_vectors
from paddock.llm.page_nodes import TOKEN, read
from paddock.llm.page_text import main_text
from paddock.llm.reply_trees import conversations, formatted, read_turns
from paddock.llm.toxicity import ToxicityModel, fold
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_vectors_link_by_cosine_within_a_label(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 16))
    rows = [(k, k % 2, (centres[k % 20] + random.normal(size=16) * 0.1).tolist()) for k in range(200)]
    rows += [(300, 0, rows[0][2]), (301, None, rows[0][2]), (302, 0, None), (303, 0, [0.0] * 16), (304, 0, [float("nan")] * 16), (305, 0, [None] * 16), (306, 0, [1.0]), (None, 0, rows[0][2])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows[:201]}
    wanted = {a: sum(a != b and la == lb and unit[a] @ unit[b] >= 0.93 for b, lb, _ in rows[:201]) for a, la, _ in rows[:201]}
    assert sum(abs(found[i].n_links - n) for i, n in wanted.items()) <= 0.02 * sum(wanted.values())
    assert found[300].component_id == 0 and all(found[i].n_links == 0 and found[i].kept for i in range(301, 307))


def test_forward_recursion_sums_over_all_paths():
    model = States.random(3, np.array([0.5, 0.3, 0.2]))
    ids = np.array([0, 2, 1, 1, 0])
    paths = itertools.product(range(3), repeat=5)
    total = sum(model.start[p[0]] * math.prod(model.say[i, s] for i, s in zip(ids, p, strict=True)) * math.prod(model.move[a, b] for a, b in itertools.pairwise(p)) for p in paths)
    assert np.isclose(model.likelihoods(ids, np.array([0]), np.array([5]))[0], math.log(total))


def test_segments_count_every_word_and_move_once():
    sizes = np.array([700, 1, 257, 256, 40])
    begins, ids = np.cumsum(sizes) - sizes, np.random.default_rng(1).integers(0, 9, sizes.sum())
    starts, moves, spoken = States.random(3, np.full(9, 1 / 9)).expected(ids, *hidden_markov._segments(begins, sizes))
    assert np.allclose([starts.sum(), moves.sum()], [len(sizes), sizes.sum() - len(sizes)], rtol=1e-4)
    assert np.allclose(spoken.sum(axis=1), np.bincount(ids), rtol=1e-4)


def test_states_beat_word_frequencies_on_texts_kept_out(texts):
    kinds = ("red green blue pink", "one two three four")
    rows = [(k, " ".join(np.random.default_rng(k).choice(kinds[k % 2].split(), 40))) for k in range(60)] + [(900, None), (905, "unseen")]
    found = {r.doc_id: r for r in score_texts(texts(rows), F.col("doc_id") % 5 == 0, states=2).collect()}
    assert all(found[k].score > found[k].base_score for k in range(0, 60, 5))
    assert (found[900].n_tokens, found[900].n_known, found[905].n_tokens, found[905].n_known) == (1, 1, 2, 1)


def test_states_learn_words_that_are_not_common(texts, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COMMON", 3)
    kinds = [[f"{kind}{n}" for n in range(12)] + [kind] * 6 for kind in ("sea", "hill")]
    rows = [(k, " ".join(np.random.default_rng(k).choice(kinds[k % 2], 40))) for k in range(80)]
    found = {r.doc_id: r for r in score_texts(texts(rows), F.col("doc_id") % 5 == 0, states=2, rounds=8).collect()}
    # Knowing a text's kind doubles the chance of each of its 40 words.
    assert all(found[k].score - found[k].base_score > 0.8 * 40 * math.log10(2) for k in range(0, 80, 5))


def test_toxic_words_are_learned_and_seen_through_disguise(texts, spark):
    rows = [(k, " ".join(np.random.default_rng(k).choice(["calm", "river", "stone", "walk"], 20 + k % 17)) + (" grobblefink" if k % 4 == 0 else "")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = ToxicityModel.fit(texts(rows), labels, exceptions=("grobblefink bridge",))
    asked = texts([(1, "river GR0BBLEF1NK stone"), (2, "river stone"), (3, None), (4, ""), (5, "the grobblefink bridge")])
    assert {r.doc_id: r.predicted for r in model.score(asked).collect()} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    assert fold("L0SеR!") == " loser" and fold(None) == ""
    assert ToxicityModel.fit(texts(rows), labels.limit(0)).score(asked).count() == 5


def test_segmentations_come_in_order_and_decode_exactly(texts):
    pieces = piece_lattice.Pieces(VOCABULARY)

    def all_ways(chunk: str, at: int = 0):
        if at == len(chunk):
            yield 0.0, ()
        for end in range(at + 1, len(chunk) + 1):
            if found := pieces.ids.get(chunk[at:end]):
                yield from ((s + found[1], (found[0], *rest)) for s, rest in all_ways(chunk, end))

    ways = sorted(all_ways(" another"), reverse=True)
    assert np.allclose([s for s, _ in pieces.segmentations(" another", 10)], [s for s, _ in ways[:10]])
    _, score, others = piece_lattice.Encoder(pieces, 5).encode(["another"])[0]
    assert np.allclose([score, *(o["score"] for o in others)], [s for s, _ in ways[:5]])
    rows = [(1, "  two  spaces\n\nand ▁ é 中 🐎 \t"), (2, ""), (3, None), (4, "x" * 500), (5, "a\u0000b")]
    encoded = piece_lattice.encode(texts(rows), VOCABULARY)
    assert {r.doc_id: r.text for r in piece_lattice.decode(encoded, VOCABULARY).collect()} == {i: t or "" for i, t in rows}


def test_best_reply_paths_become_conversations(spark):
    rows = [(1, 1, None, 1.0, "user", "hi"), (1, 2, 1, 0.5, "assistant", "a~1</turn>"), (1, 3, 1, 0.9, "assistant", None), (1, 4, 3, 0.1, "user", "x"),
            (1, 8, 9, 5.0, "user", "circle"), (1, 9, 8, 5.0, "user", "circle"), (2, 5, 77, None, None, "~0"), (None, 1, None, 1.0, "user", "lost")]
    found = conversations(spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, score double, role string, text string"), keep=2)
    turns = {(r.tree_id, r["rank"]): [tuple(t) for t in r.turns] for r in found.withColumn("turns", read_turns(formatted(F.col("segments")))).collect()}
    assert turns == {(1, 1): [("user", "hi"), ("assistant", "a~1</turn>")], (1, 2): [("user", "hi"), ("assistant", ""), ("user", "x")], (2, 1): [("", "~0")]}


def test_text_after_skipped_elements_without_an_end_tag_stays():
    # Broken markup made up for the test.
    said = lambda html: " ".join("".join(text for _, text in read(html)[1]).split())
    assert said("<html><head><title>Name</title><meta charset=utf-8><style>p {}</style><body><p>One</p>") == "One"
    assert said("<head><title>Name</title><p>One") == "One"
    assert said('<div><svg width="1"/><p>One</p><svg><path d="M0"/></svg><p>Two</p></div>') == "One Two"
    assert said("<svg><svg><text>x</text></svg><text>y</text></svg><p>One</p><svg><path/><p>Two") == "One Two"
    assert said("<iframe src=a><p>One</p><iframe>x</iframe><p>Two</p><button-row>Three</button-row>") == "One Two Three"
    assert said("<p>One</p><script>if (a) '<p>Two</p>'") == "One"


def test_main_text_of_pages_with_other_layouts(spark):
    pages, wanted = [(-1, None), (-2, ""), (-3, "<p>")], {-1: "", -2: "", -3: ""}
    for seed in range(90_000, 90_100):
        html = page_layouts.page(seed)
        main = [False, *("data-main" in t["attributes"] for t in TOKEN.finditer(html) if t["tag"] and not t["close"] and t["tag"] != "a")]
        wanted[seed] = " ".join("".join(text if main[n] else " " for n, text in read(html)[1]).split())
        pages.append((seed, html.replace(" data-main", "")))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")).collect()}
    assert all(found[i] == "" for i in (-1, -2, -3))
    assert sum(found[i] == text for i, text in wanted.items()) >= 90


def test_counts_and_base_scores_of_every_row(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COMMON", 3)  # most words go the way of uncommon ones
    rows = [(k, " ".join(random.Random(k).choices(["the", "The", "hedge", "fox", "über", f"only{k}"], k=k))) for k in range(40)]
    rows += [(5, "fox fox again"), (5, "again hedge"), (None, "lost hedge words"), (None, None), (77, ""), (78, " \n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    tokens = lambda text: [*re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split(), ""]
    counts = Counter(w for i, t in rows if i is not None and i % 3 for w in tokens(t))
    total = counts.total()
    expected = sorted((-1 if i is None else i, len(own), sum(counts[w] > 0 for w in own), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), 6)) for i, t in rows for own in [tokens(t)])
    found = hidden_markov.score_texts(docs, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True))).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(math.isfinite(r.score) for r in found)
    assert hidden_markov.score_texts(docs.limit(0), F.lit(False)).count() == 0
