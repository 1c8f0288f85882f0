"""Language by code length: held-out accuracy, exact prices, odd texts."""

import math

import numpy as np
import pyarrow as pa

from ledgerlens.llm import jobs, language
from ledgerlens.llm.text import slices


def plain_bits(counts, text):
    """Prediction by partial matching, written out byte by byte."""
    total = 0.0
    for i, b in enumerate(text):
        for size in range(min(language.ORDER, i), -2, -1):
            if size < 0:
                total += 8
                break
            seen = counts.get(text[i - size : i], {})
            if b in seen:
                total -= math.log2(seen[b] / (sum(seen.values()) + len(seen)))
                break
            if seen:
                total -= math.log2(len(seen) / (sum(seen.values()) + len(seen)))
    return total


def test_exact_code_lengths():
    training = {"x": [b"the cat sat on the mat", b"a hat"], "y": [b"der hund und die katze"]}
    grams, trees = {}, {}
    for name, texts in training.items():
        grams[name] = {}
        for gram, n in zip(*language._grams(pa.array([t.decode() for t in texts])), strict=True):
            key = int(gram).to_bytes(language.ORDER + 1, "big")
            grams[name][key] = grams[name].get(key, 0) + int(n)
        tree = trees[name] = {}
        for text in texts:
            for i, b in enumerate(text):
                for size in range(min(language.ORDER, i) + 1):
                    follow = tree.setdefault(text[i - size : i], {})
                    follow[b] = follow.get(b, 0) + 1
    model = language.grow(grams)
    texts = ["the hat", "", "und zq 7", "h", "die katze sat"]
    bits = np.concatenate([model.code_lengths(data, at) for _, data, at in slices(pa.array(texts))])
    assert np.allclose(bits, [[plain_bits(trees[n], t.encode()) for n in ("x", "y")] for t in texts], atol=1e-3)


def test_held_out_accuracy(spark, tables_dir):
    truth = {r.doc_id: r.lang for r in jobs.table(spark, tables_dir, "documents").collect()}
    rows = [r for r in jobs.document_languages(spark, tables_dir).collect() if r.held_out and r.lang_pred != language.UNKNOWN]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, None, "en"), (3, "", "de"), (4, "12 !! 3", None), (5, "der hund und", "de"), (None, "the", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'clash' as score")
    trees = language.train(docs)
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, trees).collect()}
    assert got == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de", None: "en"}
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}
