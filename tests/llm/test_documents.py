"""Operators on documents against brute force, the libraries they must equal, or an exact round trip."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from aqflow.llm import bpe, chunks, mixing, near_duplicates, ngram, quality, shards, token_files
from aqflow.llm.segments import PATTERN

# Made-up texts: null, empty, white space only, repeated, accented and long.
ODD = [None, "", " \n ", "one two", "one two", "Één été, l'œuf!", "x" * 5000, "a  b\n\n c's 12 ", "<|endoftext|>"]


def words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_base_scores_equal_a_plain_count(documents):
    texts = ODD + [words(i, 30, 20) for i in range(40)]
    found = {r.doc_id: r for r in ngram.held_out_scores(documents(texts)).collect()}
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    out = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in enumerate(texts) if i not in out for w in split(t))
    n = sum(counts.values())
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in out, len(split(t)), sum(counts[w] > 0 for w in split(t)), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in split(t)), rel_tol=1e-9)


def test_word_probabilities_add_up_to_one(documents):
    from aqflow.llm.text_arrays import word_hashes
    model = ngram.train(documents([words(i, 50, 12) for i in range(30)]))
    own = [f"w{i}".encode() for i in range(12)] + [b"unseen"]
    data, ends = np.frombuffer(b"".join(own), np.uint8), np.cumsum([len(w) for w in own])
    hashes = word_hashes(data, ends - [len(w) for w in own], ends)
    following = np.append(hashes, ngram._END)
    for before in hashes:
        assert math.isclose(model.probabilities(np.full(14, before), following).sum(), 1, abs_tol=1e-5)


def test_scores_equal_a_plain_kneser_ney_model_of_each_order(documents):
    texts = [words(i, 40, 9) for i in range(30)]
    split = [t.split() + ["</s>"] for t in texts]
    for order in (1, 2, 3, 4):
        padded = [["<s>"] * (order - 1) + t for t in split]
        counts = {order: Counter(tuple(t[i:i + order]) for t in padded for i in range(len(t) - order + 1))}
        for k in range(order - 1, 0, -1):
            counts[k] = Counter(run[1:] for run in counts[k + 1])
        taken = {k: ngram._discounts(*(sum(c == i for c in counts[k].values()) for i in (1, 2, 3, 4))) for k in counts}
        following = {}
        for k in counts:
            for run, c in counts[k].items():
                following.setdefault(run[:-1], {}).setdefault(k, []).append(c)

        def probability(run):
            if not run:
                return 1 / (len({w for t in split for w in t}) + 1)
            k, lower = len(run), probability(run[1:])
            own = following.get(run[:-1], {}).get(k)
            if not own:
                return lower
            c = counts[k][run]
            return (c - taken[k][min(c, 3)] + sum(taken[k][min(x, 3)] for x in own) * lower) / sum(own)

        docs = documents(texts + ["w1 w2 unseen w3 w1"])
        model = ngram.train(docs.where("doc_id < 30"), order, shard_tokens=300)
        found = {r.doc_id: r.score for r in ngram.score(docs, model).collect()}
        for i, t in enumerate(padded + [["<s>"] * (order - 1) + "w1 w2 unseen w3 w1 </s>".split()]):
            want = sum(math.log10(probability(tuple(t[j:j + order]))) for j in range(len(t) - order + 1))
            assert math.isclose(found[i], want, rel_tol=1e-5)


def test_words_are_told_apart_by_their_whole_hash(documents):
    from aqflow.llm.text_arrays import word_hashes
    model = ngram.train(documents(["a b"] * 9 + ["c d"]))
    a, b = word_hashes(np.frombuffer(b"ab", np.uint8), np.array([0, 1]), np.array([1, 2]))
    # Hashes of words that never occurred; the first shares all but the lowest bit with a known one.
    near, far = b ^ np.uint64(1), ~b
    p = model.probabilities(np.full(3, a), np.array([b, near, far]))
    assert p[0] > p[1] == p[2]


def test_the_word_before_last_changes_the_score(documents):
    texts = ["a x b", "c x d"] * 20 + ["a x d"]
    found = {r.doc_id: r.score for r in ngram.score(documents(texts), ngram.train(documents(texts[:-1]))).collect()}
    assert found[0] > found[40] + 0.5


def test_bpe_equals_tiktoken_and_decodes_to_the_text(documents):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rng = random.Random(3)
    parts = ["a", "'s", " ", "  ", "\n", "\t", "é", "中", "\x85", " ", "\x1c", "1", "the", " of", "ll", "!", "\U0001f600"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(12)) for _ in range(500)]
    for r in bpe.encode_and_decode(documents(texts), path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    encoded = bpe.encode(documents(texts), path)
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, path).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_token_files_give_back_the_ids(spark, documents):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ODD + [words(i, 300) for i in range(60)]
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, token_files.write_token_files(documents(texts), path)).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_segments_encode_as_the_library_does(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer
    from aqflow.llm import segment_table, token_files
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng = random.Random(5)
    parts = ["a", "'s", " ", " ", "  ", "\n", "\t", "é", "à", "中", "\x85", "\u3000", "\u2003", "\xa0", "\x1c", "1", "the", " of", "ll", "!", "\U0001f600"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000)]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    table = token_files._encoder.__wrapped__(tokenizer_file("byte_bpe_50k.json"))
    table.most = 500

    def check():
        for at in range(0, len(texts), 700):
            ids, offsets = table.texts(pa.array(texts[at:at + 700], pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == want[at:at + 700]
    check()
    # Hashes of three bits: nearly all segments collide, and the ids stay right.
    hashes = segment_table.range_hashes
    monkeypatch.setattr(segment_table, "range_hashes", lambda *x: hashes(*x) & np.uint64(7))
    table._clear()
    check()


def test_a_shared_passage_is_cut_from_the_later_documents(documents):
    passage = words(1, 60)
    texts = ODD + [f"{words(10 + i, 40)} {passage} {words(50 + i, 40)}" for i in range(4)] + [words(99, 200)]
    found = {r.doc_id: r for r in chunks.remove_repeats(documents(texts)).collect()}
    first = len(ODD)
    for i, t in enumerate(texts):
        if first < i < first + 4:
            assert found[i].removed_words >= 30 and found[i].first_docs == [first]
            assert words(10 + i - first, 40) in found[i].text and words(50 + i - first, 40) in found[i].text
        else:
            assert found[i].text == t and found[i].removed_words == 0


def test_phrases_from_different_places_are_no_passage(documents):
    phrases = [words(1000 + i, 12, 10**6) for i in range(300)]
    rng = random.Random(6)
    drawn = [[rng.randrange(300) for _ in range(15)] for _ in range(100)]
    seen, texts = set(), []
    for row in drawn:
        kept = row[:1]
        for i in row[1:]:
            # No two phrases stand side by side twice.
            if (kept[-1], i) not in seen and kept[-1] != i:
                seen.add((kept[-1], i))
                kept.append(i)
        texts.append(" ".join(phrases[i] for i in kept))
    assert all(r.removed_words == 0 and r.text == texts[r.doc_id] for r in chunks.remove_repeats(documents(texts)).collect())


def test_documents_with_low_scores_go(spark, documents):
    texts = [words(i, 40, 50) if i % 2 else words(i, 40, 50).upper() + " !!" for i in range(200)] + ODD
    docs = documents(texts)
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int"))
    kept, scores = quality.keep_accepted(docs, model, 0.5), {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_near_copies_share_a_class(documents, monkeypatch):
    # Small limits, so that the few rows here reach the tiles as well.
    monkeypatch.setattr(near_duplicates, "SMALL", 2)
    monkeypatch.setattr(near_duplicates, "TILE", 4)

    def edited(text, seed, n):
        out = text.split()
        for i in random.Random(seed).sample(range(len(out)), n):
            out[i] = f"new{seed}x{i}"
        return " ".join(out)
    base = words(5, 200)
    texts = ODD + [edited(base, i, 1 + i % 3) for i in range(25)] + [words(100 + i, 80) for i in range(80)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    shingles = [{tuple((t or "").lower().split()[j:j + 5]) for j in range(max(1, len((t or "").split()) - 4))} - {()} for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if a | b and len(a & b) / len(a | b) >= 0.8:
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if x == old else x for x in want]
    assert found == dict(enumerate(want))


def test_words_that_many_documents_share_make_no_near_copies(documents):
    notice = words(7, 80)
    # A fifth of the long texts end with the notice; two short ones hold little else, and two others little but text of their own.
    texts = [f"{words(100 + i, 300)} {notice if i % 5 == 0 else ''}" for i in range(300)]
    texts += [f"{words(900, 8)} {notice}", f"{words(901, 8)} {notice}", f"{words(902, 8)} {words(8, 80)}", f"{words(903, 8)} {words(8, 80)}"]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert found == {i: 302 if i == 303 else i for i in range(304)}


def test_each_source_stays_within_a_block_of_its_share(documents):
    slots = mixing.slots_per_period({"a": 5, "b": 3, "c": 0.2}, 100)
    plan = mixing.schedule(slots)
    for name, n in slots.items():
        taken = np.cumsum([k == name for k, _, _ in plan])
        assert np.abs(taken - n / 100 * np.arange(1, 101)).max() < 1
    texts = ["t"] * 200
    docs = documents(texts, [None if i % 5 == 0 else "b" for i in range(200)])
    rows = mixing.mixed_order(docs, {None: 1, "b": 3}, block=2, period=100).collect()
    assert sorted(r.position for r in rows) == list(range(200)) and {r.doc_id for r in rows} == set(range(200))
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs).count() == 200


def test_encoded_documents_keep_their_position_in_the_mix(spark, documents, scratch_dir):
    import corpus_pipeline
    tokenizer_file("byte_bpe_50k.tiktoken")
    docs = documents([words(i, 5 + i) for i in range(120)], ["a" if i % 4 else "b" for i in range(120)])
    # Several files, which Spark reads back by size and not by name.
    corpus_pipeline.mix_sources(spark, docs, "").repartition(5, "doc_id").write.parquet(f"{scratch_dir}/mixed")
    rows = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "").collect()
    want = {r.doc_id: r.position for r in mixing.mixed_order(docs).collect()}
    assert {r.doc_id: r.position for r in rows} == want
    assert [r.position for r in rows] == list(range(120)) and all(r.ids for r in rows)


def test_texts_are_encoded_in_the_order_that_mixing_gave_them(spark, documents):
    import corpus_pipeline
    tokenizer_file("byte_bpe_50k.tiktoken")
    mixed = corpus_pipeline.mix_sources(spark, documents([words(i, 5) for i in range(40)], ["a" if i % 4 else "b" for i in range(40)]), "")
    want = [r.doc_id for r in mixed.collect()][::-1]
    turned = mixed.withColumn("mix_position", 39 - mixed.mix_position)
    assert [(r.position, r.doc_id) for r in corpus_pipeline.encode_texts(spark, turned, "").collect()] == list(enumerate(want))


def test_documents_without_an_id_are_mixed_and_written(spark, documents):
    docs = documents(["one", "two three", "four five six"]).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "source")
    assert sorted(r.text for r in mixing.mix(docs).collect()) == ["four five six", "one", "two three"]
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 2]
    assert rows[0].start == 0 and rows[1].start == rows[0].n_tokens and rows[2].start == rows[1].start + rows[1].n_tokens


def test_the_classifier_separates_held_out_texts(spark, documents):
    texts = [words(i, 40, 50) if i % 2 else words(i, 40, 50).upper() + " !!" for i in range(300)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    rows = quality.quality_scores(documents(texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in held) >= 0.95 * len(held)


def test_shards_are_contiguous_and_even(documents):
    texts = ODD + [words(i, 5 + i % 40) for i in range(400)]
    rows = shards.balanced_shards(documents(texts), 6).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents(["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (ngram.held_out_scores(none), chunks.remove_repeats(none), near_duplicates.near_duplicate_classes(none),
                  mixing.mixed_order(none), quality.quality_scores(none, labels), shards.balanced_shards(none)):
        assert found.count() == 0


def test_the_last_document_of_a_large_corpus_is_in_the_last_shard(spark):
    total = 123_456_789_012_345
    rows = spark.createDataFrame([(0,), (total // 24 - 1,), (total // 24 + 1,), (total - 1,)], "before long")
    assert [r[0] for r in rows.select(shards.shard_of(rows.before, total, 24)).collect()] == [0, 0, 1, 23]
