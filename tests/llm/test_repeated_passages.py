"""Removal of passages that earlier documents have, against plain Python on texts that are made up here."""

import random
import re

import pytest

from signalyard.llm import repeated_passages

SCHEMA = "doc_id long, text string, source string, place int, start long, hash long"


def table(spark, rows):
    """Documents with further columns named like those the operator makes."""
    return spark.createDataFrame([(i, t, "web", 1, None, 3) for i, t in rows], SCHEMA)


def by_hand(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][a:a + size]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - size + 1):
            if first[tuple(own[a:a + size])] < i:
                gone.update(range(a, a + size))
        kept[i] = (len(own), len(gone), " ".join(w for a, w in enumerate(own) if a not in gone))
    return kept


def some_texts(rng):
    def prose(n):
        return [rng.choice("abcdefghij") + rng.choice(["an", "to"]) + str(rng.randrange(30)) for _ in range(n)]

    base, passage = prose(120), prose(25)
    texts = [None, "", " \t\n", "one", "x " * 300, "x " * 80, "a b " * 40, " ".join(base), " ".join(base).upper()]
    for _ in range(40):  # near copies, edited here and there
        own = list(base)
        for _ in range(rng.randrange(1, 7)):
            own[rng.randrange(len(own)):][:1] = []
            own[rng.randrange(len(own))] = rng.choice(["new", "Köln", "\U0001d11e"])
        texts.append("\n".join(own[rng.randrange(9):len(own) - rng.randrange(9)]))
    for _ in range(30):  # a passage that starts anywhere and is sometimes cut
        texts.append(" ".join(prose(rng.randrange(30)) + passage[rng.randrange(4):25 - rng.randrange(14)] + prose(rng.randrange(20))))
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("size, together", [(13, 1000), (12, 2), (5, 3)])
def test_words_left_equal_those_of_a_plain_search(spark, monkeypatch, size, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    rows = some_texts(random.Random(size))
    found = repeated_passages.remove_passages(table(spark, rows), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == by_hand(rows, size)
    assert len(found) == len(rows)


def test_empty_tables_and_missing_ids(spark):
    assert repeated_passages.remove_passages(table(spark, [])).count() == 0
    text = " ".join(str(i) for i in range(30))
    found = repeated_passages.remove_passages(table(spark, [(None, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 30, 0), (0, 30, 0), (1, 30, 0), (2, 30, 30)]


def test_copies_read_together_are_indexed_once(spark):
    copy, other = (" ".join(f"{word}{i}" for i in range(28)) for word in "ab")
    rows = [(i, copy) for i in range(300, 0, -1)] + [(0, other), (301, other), (302, "x " * 70)]
    docs = table(spark, rows).coalesce(1)
    found = repeated_passages._blocks(docs, 13, 7, 7, once=True).collect()
    assert sorted((r.doc_id, r.at) for r in found if r.doc_id < 302) == [(i, at) for i in (0, 1) for at in (0, 7, 14, 21)]
    assert sum(r.doc_id == 302 for r in found) == 1
