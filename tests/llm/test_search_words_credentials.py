"""Ranked search, spelling variants and credentials against plain versions on small made-up texts, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

from paddock.llm.credentials import find_credentials
from paddock.llm.ranked_search import ranked_documents
from paddock.llm.spelling_variants import one_edit, spelling_variants, word_counts

ODD = [(None, "no id, rare words"), (900, None), (901, ""), (902, " \t\n"), (903, "ÄÖ ×÷ naïve NAÏVE Straße ſ K")]


def low(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked(docs, items, wanted):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(low(t or "")))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in held:
            norm = 100 - 75 + 75 * own.total() * n_docs // total
            parts = (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm)) for t in term.findall(low(text or "")) if own[t])
            scores.append((-sum(parts), doc))
        best = sorted(s for s in scores if s[0] < 0)[:wanted]
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return out


def test_ranked_documents_equal_scoring_all(spark, texts):
    rng, words = random.Random(3), [f"w{k}" for k in range(60)]
    docs = [(k, " ".join(rng.choices(words, weights=[60 - i for i in range(60)], k=rng.randrange(1, 80)))) for k in range(300)]
    docs += [(300 + k, docs[k][1]) for k in range(40)] + [d for d in ODD if d[0] is not None]
    items = [(k, " ".join(rng.choices([*words, "nowhere"], k=rng.choice([1, 3, 90])))) for k in range(30)] + [(40, None), (41, "!?"), (42, "NAÏVE straße")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_documents(texts(docs).repartition(3), asked, wanted=10).collect()
    assert len(found) > 250
    assert {tuple(r) for r in found} == ranked(docs, items, 10)
    assert ranked_documents(texts([]), asked).count() == 0
    assert ranked_documents(texts(docs), asked.limit(0)).count() == 0


def test_documents_without_an_id_are_never_ranked(spark, texts):
    asked = spark.createDataFrame([(1, "rare")], "item_id long, text string")
    assert [r.doc_id for r in ranked_documents(texts([(None, "rare"), (5, "rare words"), (6, "other")]), asked).collect()] == [5]


def test_word_counts_with_slips(texts):
    docs = [(k, " ".join(random.Random(k).choices(["Schön", "garden", "GARDEN", "a", "ÀÉÿ", "x1y", "日本go"], k=50))) for k in range(60)] + ODD
    expected = Counter()
    for doc, text in docs:
        for word in map(low, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    del expected[""]
    assert {r.word: r.n for r in word_counts(texts(docs), slip=7).collect()} == expected


def test_spelling_variants_equal_all_pairs(spark):
    rng, counts = random.Random(5), {}
    for _ in range(120):
        word = "".join(rng.choices("abenrtsöx", k=rng.randrange(4, 12)))
        counts[word] = rng.randrange(3, 2000)
        for _ in range(6):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "e", "q", word[at] + "a"]) + word[at + 1 :]
            counts[word] = rng.randrange(3, 300)
    counts["y" * 5000] = counts["y" * 5001] = 7
    near = defaultdict(list)
    for a in counts:
        for b in counts:
            cuts = lambda w: {w[:k] + w[k + 1 :] for k in range(len(w))}
            same_length = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
            if same_length or (abs(len(a) - len(b)) == 1 and min(a, b, key=len) in cuts(max(a, b, key=len))):
                near[a].append(b)
                assert one_edit(a, b)
    form = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in near}
    form = {a: b for a, b in form.items() if counts[b] >= 2 * counts[a]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)
    assert spelling_variants(rows.limit(0)).count() == 0


# All credentials below are made up for these tests.
KEY = "AKIA" + "Z9Q4T7XW2M5K8R3B"
LONE = "q7Rz0Lm4Vb9Xc2Tn6Yp1"


def test_credentials_by_who_holds_them(spark):
    assigned = 'PassWord"  : "hunter2hunter2" secret=short token=aaaaaaaa apikey=Kelvin api_KEY=secret=abcdefgh'
    rows = [(k, f"{KEY} here", f"owner{k % 4}") for k in range(8)]
    rows += [(20, f"é {LONE} and {assigned}", "owner0"), (21, "0123456789abcdef" * 4 + "g", None), (None, "token:abcdefghijk", "owner1"),
             (22, None, "owner1"), (23, "", "owner1"), (24, "a/plain/path/of/words/and/more", "owner2"), (20, f"é {LONE} and {assigned}", "owner0")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, found int")
    found = find_credentials(docs).collect()
    assert len(found) == len(rows)
    kinds = {"assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 8, "access": 16, "hex": 32}
    by_id = {r.doc_id: r for r in found}
    for doc, text, _ in rows:
        base = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(kinds.items())
                      for m in p.finditer(text or "") if len(m[m.re.groups]) >= least[kind])
        r = by_id[doc]
        assert r.base_sha256 == hashlib.sha256(",".join(b[2] for b in base).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(b[1] == k for b in base) for k in range(3)]
        assert {b[2] for b in base} <= set(r.spans.split(",")) or not base
    assert all((by_id[k].n_copied, by_id[k].n_live) == (1, 0) for k in range(8))
    assert by_id[20].spans.startswith("bare:2:22,assign:27:") and by_id[20].n_live == 1
    assert by_id[22].spans == by_id[23].spans == by_id[24].spans == ""
    assert find_credentials(docs.limit(0)).count() == 0


def test_a_bare_value_that_many_owners_copy_is_no_credential(spark):
    rows = [(k, f"see {LONE}", f"owner{k}") for k in range(6)] + [(9, f"see {LONE[::-1]}", "owner1")]
    found = {r.doc_id: r.spans for r in find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {**dict.fromkeys(range(6), ""), 9: "bare:4:24"}
