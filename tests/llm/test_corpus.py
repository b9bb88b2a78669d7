"""Text operators against plain versions on small made-up texts, odd rows included."""

import random

import numpy as np
import pytest

from paddock.llm.components import components
from paddock.llm.cuckoo import CuckooFilter
from paddock.llm.decontamination import benchmark_matches, without_benchmark
from paddock.llm.line_dedup import LineIndex, drop_repeated_lines
from paddock.llm.near_documents import near_documents
from paddock.llm.repeated_spans import drop_repeated_spans

ODD = [(None, "no id"), (900, None), (901, ""), (902, " \t\n"), (903, "two words")]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(words)]


def shingles(text: str, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def groups(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id that each set reaches over sets that overlap by 80 % of their union."""
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(70, 70), (None, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 40)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_documents_equal_all_pairs(texts):
    base, rows = prose(1, 120), []
    for k in range(40):
        rng, copy = random.Random(k), list(base)
        for at in rng.sample(range(120), k % 8):
            copy[at] = f"edit{k}x{at}"
        rows.append((k, " ".join(copy)))
    rows += [(100 + k, " ".join(prose(k + 50, 30))) for k in range(20)] + [(200, "a b c"), (201, "A b\nc"), *ODD]
    sets = {i: shingles(t, 4) for i, t in rows if i is not None}
    group = groups(sets)
    found = near_documents(texts(rows), shingle_words=4).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_documents(texts([])).count() == 0


def test_a_crowd_of_texts_just_too_far_apart_keeps_its_few_links(texts):
    base, rows = prose(7, 120), []
    for k in range(230):
        rng, copy = random.Random(k // 2 if k < 60 else k), list(base)
        for place, at in enumerate(rng.sample(range(3, 117), 3)):
            copy[at] = f"edit{k}x{at}" if place == 0 or k >= 60 else f"pair{k // 2}x{at}"
        rows.append((k, " ".join(copy)))
    sets = {i: shingles(t, 4) for i, t in rows}
    expected = groups(sets)
    assert 100 < len(set(expected.values())) < 230
    assert {r.doc_id: r.component_id for r in near_documents(texts(rows), shingle_words=4).collect()} == expected


def test_lines_go_except_from_the_last_document(texts):
    line = "this line is long enough to be counted as repeated"
    rows = [(k, f"own {k}\n  {line.upper()} \nend\n{line}") for k in range(5)] + ODD
    found = {r.doc_id: r for r in drop_repeated_lines(texts(rows)).collect()}
    assert [found[k].text for k in range(4)] == [f"own {k}\nend" for k in range(4)]
    assert found[4].text == rows[4][1] and (found[0].n_lines, found[0].n_dropped) == (4, 2)
    assert found[900].text is None and (found[900].n_lines, found[900].n_dropped) == (1, 0)
    assert {r.text for r in drop_repeated_lines(texts(rows[1:])).where("doc_id < 5").collect()} == {r[1] for r in rows[1:5]}


def test_deleting_documents_undoes_their_insertion(texts):
    line = "this line is long enough to be counted as repeated"
    few, more = texts([(k, line) for k in range(6)]), texts([(k, line) for k in range(10, 13)])
    before = LineIndex.build(few)
    both = before.insert(more)
    said = lambda index: sorted(map(tuple, index.repeated_lines().collect()))
    assert said(both) == [(k, 0) for k in (0, 1, 2, 3, 4, 5, 10, 11)]
    assert said(both.delete(more)) == said(before) == [(k, 0) for k in range(5)]
    assert said(both.delete(few)) == []


def test_cuckoo_filter_finds_all_it_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    kept = CuckooFilter(100)
    kept.add(keys)
    assert kept.holds(keys).all()
    kept.remove(keys[:2500])
    again = CuckooFilter.from_bytes(kept.to_bytes())
    assert again.holds(keys[2500:]).all() and again.holds(keys[:2500]).mean() < 0.01


def test_benchmark_items_are_found_in_long_texts(texts, spark):
    items = [(k, " ".join(prose(k, 12 + 3 * k))) for k in range(20)]
    far = " ".join(prose(99, 30_000))
    rows = [(k, f"{far[: 7000 * k]} {text} {far}") for k, text in items] + [(100, far), (101, " ".join(items[5][1].split()[:12])), *ODD]
    bench = spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string")
    found = benchmark_matches(texts(rows), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(20)]
    assert {r.doc_id for r in without_benchmark(texts(rows), bench).collect()} == {100, 101, None, 900, 901, 902, 903}
    assert benchmark_matches(texts(rows), bench.limit(0)).count() == 0


def test_repeated_passages_stay_once(texts):
    passage = " ".join(" ".join(prose(k, 10)).capitalize() + "." for k in range(6))
    own = lambda k: " ".join(prose(100 + k, 15)).capitalize() + "."
    rows = [(k, f"{own(k)} {passage} {own(k + 50)}") for k in range(5)] + [(20, "Short one. Short one."), *ODD]
    found = {r.doc_id: r for r in drop_repeated_spans(texts(rows)).collect()}
    assert len(found) == len(rows)
    assert found[0].text == rows[0][1] and found[20].text == "Short one. Short one." and found[900].text is None
    assert all((found[k].text, found[k].n_removed) == (f"{own(k)} {own(k + 50)}", 6) for k in range(1, 5))


def test_short_sentences_that_close_a_repeated_passage_go(texts):
    sentence = lambda k, n: " ".join(prose(k, n)).capitalize() + "."
    passage = " ".join(sentence(k, n) for k, n in enumerate((12, 14, 60, 3, 2, 1)))
    rows = [(1, passage), (2, passage), (3, f"{sentence(50, 30)} {passage} {sentence(51, 5)}"), (4, f"{sentence(3, 3)} {sentence(4, 2)}")]
    found = {r.doc_id: r.text for r in drop_repeated_spans(texts(rows)).collect()}
    assert found == {1: passage, 2: "", 3: f"{sentence(50, 30)} {sentence(51, 5)}", 4: rows[3][1]}


def test_repeated_text_without_sentence_marks_goes(texts):
    long, own = " ".join(prose(1, 300)), lambda k, n: " ".join(prose(100 + k, n))
    few = " ".join(["a, b, c, d,", "b, a, d, c,"][k * k % 7 % 2] for k in range(40))
    rows = [(1, f"{own(1, 9)}. {long}."), (2, f"{own(2, 9)}. {long}. {own(3, 9)}."), (3, f"{own(4, 33)} {long} {own(5, 33)}"), (4, few), (5, few), (6, "x " * 500)]
    found = {r.doc_id: r.text for r in drop_repeated_spans(texts(rows)).collect()}
    assert found[1] == rows[0][1] and found[4] == few and found[5] == ""
    assert found[2].startswith(own(2, 9)) and found[2].endswith(own(3, 9) + ".") and len(found[2].split()) < 18 + 30
    assert found[3].startswith(own(4, 33)) and found[3].endswith(own(5, 33)) and len(found[3].split()) < 66 + 60
    assert 20 <= len(found[6].split()) <= 60


@pytest.mark.parametrize("run", [drop_repeated_lines, drop_repeated_spans])
def test_empty_tables_give_empty_results(texts, run):
    assert run(texts([])).count() == 0
