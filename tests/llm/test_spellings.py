"""Spelling groups: compared with trying every edit against a dictionary in Python."""

import re

from ledgerlens.llm import jobs, spellings
from ledgerlens.llm.spellings import LETTERS, spelling_groups

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def plain_groups(texts, min_letters, min_count, times):
    """Sorted (word, n, near words, form, n of the form, root)."""
    counts = {}
    for text in texts:
        for run in RUN.findall(text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            counts[word] = counts.get(word, 0) + 1
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    forms, near_counts = {}, {}
    for word, n in words.items():
        edits = {word[:i] + word[i + 1 :] for i in range(len(word))}
        for letter in map(chr, LETTERS.tolist()):
            edits |= {word[:i] + letter + word[i + 1 :] for i in range(len(word))} | {word[:i] + letter + word[i:] for i in range(len(word) + 1)}
        near = sorted((-words[e], e) for e in edits - {word} if e in words)
        near_counts[word] = len(near)
        if near and -near[0][0] >= times * n:
            forms[word] = near[0][1]
    out = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, n, near_counts[word], forms.get(word), words.get(forms.get(word)), root))
    return sorted(out, key=lambda r: r[0])


def grouped(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_odd_rows(spark):
    """Chains of forms, ties, doubled letters, accents, very long words, and texts without words."""
    texts = ["letter " * 625, "leter " * 125, "lettr Lettr " * 12, "letr " * 5, "hello hallo hullo " * 5, "École école cole " * 4, "ÿa ×a a", None, "", "12 ...", "z" * 5000 + " " + "z" * 4999]
    texts += ["hello-HELLO_hello9hello"] * 7
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    for least, count in ((1, 1), (3, 2)):
        assert grouped(spelling_groups(docs, least, count)) == plain_groups(texts, least, count, 5)
    assert spelling_groups(docs.limit(0)).collect() == spelling_groups(docs.where("text = ''")).collect() == []


def test_crowded_filter(spark, monkeypatch):
    """A filter far too small for its words only sends more edits to the join."""
    monkeypatch.setattr(spellings, "MOST_BLOCKS", 2)
    texts = [" ".join(format(i * j, "b").replace("0", "a").replace("1", "é") for j in range(1, 60)) for i in range(1, 40)]
    got = grouped(spelling_groups(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 2))
    assert got == plain_groups(texts, 4, 2, 5) and any(r[3] for r in got)


def test_documents_table(spark, tables_dir):
    docs = jobs.table(spark, tables_dir, "documents")
    got = grouped(spelling_groups(docs))
    assert got == plain_groups([r.text for r in docs.collect()], 6, 5, 5)
