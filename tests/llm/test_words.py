"""Phrase mining, spelling variants and the toxicity classifier against brute force or held-out labels."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aqflow.llm import collocations, spelling, toxicity

# Made-up texts: null, empty, separators only, repeated, accented and one very long word.
ODD = [None, "", " \t.,;\n", "one two", "one two", "Één été, l'œuf!", "x" * 5000, "a  b\n\n c's 12 "]


def brute_collocations(rows, least, longest, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", piece.translate({c: c + 32 for c in range(65, 91)}))
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in kept.items():
            if any(b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in kept.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("dense", [1, 1 << 16])
def test_collocations_equal_a_plain_count(spark, monkeypatch, dense):
    # Tiles of four numbers a side, so that dense, sparse and far tiles all occur; workers get the values with the functions.
    monkeypatch.setattr(collocations, "TILE_BITS", 2)
    monkeypatch.setattr(collocations, "DENSE", dense)
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = [f"W{int(rng.paretovariate(0.6)) % 120}" for _ in range(60)]
        words[10:10] = "new york city hall".split() if i % 3 else "new york".split()
        texts.append(("en" if i % 4 else None, "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words)))
    rows = texts + [("fr", t) for t in ODD * 6]
    docs = spark.createDataFrame([(i, t, lang, i, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long, word string")
    found = sorted(map(tuple, collocations.collocations(docs, 5, 5, 50).collect()))
    assert found == brute_collocations(rows, 5, 5, 50) and len(found) > 60


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(2)
    first, second = ((rng.pareto(0.5, 200_000) * 50).clip(0, 2**32 - 2).astype(np.uint32) for _ in range(2))
    want = Counter(zip(first.tolist(), second.tolist()))
    for dense in (100, 1 << 40):
        monkeypatch.setattr(collocations, "DENSE", dense)
        keys, n = collocations.count_pairs(first, second)
        assert {(k >> 32, k & 0xFFFFFFFF): c for k, c in zip(keys.tolist(), n.tolist())} == want


def test_scores_stay_exact_beyond_64_bits(spark):
    row = spark.sql("SELECT (CAST(1000 AS DECIMAL(4, 0)) * CAST(99999999999999999 AS DECIMAL(17, 0)) * CAST(99999999999999998 AS DECIMAL(17, 0)))"
                    " DIV (CAST(99999999999999997 AS DECIMAL(19, 0)) * CAST(700 AS DECIMAL(19, 0))) AS s").first()
    assert row.s == 1000 * 99999999999999999 * 99999999999999998 // (99999999999999997 * 700)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice("aabcdeé") for _ in range(rng.randrange(6, 10)))
        words[word] += rng.randrange(5, 700)
        for _ in range(12):
            i, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:i] + (rng.choice("abcdé") if kind else "") + word[i + (kind != 2):]
            words[word] += rng.choice([2, 5, 6, 30, 170])
    rows = [(w, i) for w, n in words.items() for i in range(n)] + [(None, 0), ("", 1)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    counts = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    assert set(found) == set(counts)
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    assert sum(f is not None for f in form.values()) > 50
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(r) == (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))


def test_letter_runs_keep_accented_capitals(documents):
    runs = sorted(r.word for r in spelling.letter_runs(documents(["ABC-dÉf 12x", None, ""])).collect())
    assert runs == ["abc", "dÉf", "x"]


def test_toxic_words_are_found_in_held_out_texts(spark, documents):
    rng = random.Random(5)
    # Made-up words; those that begin with "zug" stand for insults.
    syllables = ["ta", "mo", "rin", "el", "gu", "zu", "ves", "po"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(3))
    texts = [" ".join([word() for _ in range(60)] + (["zug" + word()] * 2 if i % 4 == 0 else [])) for i in range(600)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None), (5, 7)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents(texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[600] == scores[601]


def test_empty_tables_give_empty_results(spark, documents):
    none = documents(["x"]).where("false").selectExpr("*", "source AS lang")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (collocations.collocations(none), spelling.spelling_variants(spelling.letter_runs(none)), toxicity.toxicity_scores(none, labels)):
        assert found.count() == 0
