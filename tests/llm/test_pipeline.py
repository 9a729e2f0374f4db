"""The whole pipeline over a folder of small tables: every document that goes has a reason to."""

import os

import pytest


def test_clean_documents_reach_the_end_in_the_order_of_the_mix(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline
    from test_documents import words

    # Made-up texts: good ones in lower case, bad ones shouted, a near copy, an exact copy, a shared passage, odd rows.
    good = [words(i, 120, 3000) for i in range(160)]
    bad = [words(500 + i, 120, 3000).upper() + " !!" for i in range(80)]
    copies = [good[0], good[1].replace(good[1].split()[60], "other"), f"{words(901, 60)} {good[2]} {words(902, 60)}"]
    texts = good + bad + copies + [None, "", " \n"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 160), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    found = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in found}
    assert [r.position for r in found] == list(range(len(found))) and len(ids) == len(found)
    assert set(range(160)) <= ids and not ids & set(range(160, 242))
    whole = {r.doc_id: len(r.ids) for r in found}
    # Of the document that holds another one's text, only its own words are left.
    assert 242 in ids and whole[242] < 1.2 * whole[2]
