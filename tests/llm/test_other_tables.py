"""Conversations, pages, vectors and piece ids on small rows that are made up here."""

import hashlib
import random

import numpy as np
import pytest

from signalyard.llm import chat_format, nearest_neighbours, sentence_pieces, web_archive
from signalyard.session import scratch_path

# Made-up turns with the marks of several templates in them.
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|> <\\\\/s>", "", None, "é𝄞 plain", "w " * 900]


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None] + ["[\\INST]", "<s><s>", "<|im_start|<|im_end|>"])
def test_escape_is_reversible(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert "<|im_end|>" not in escaped and "</s>" not in escaped and "[INST]" not in escaped


def test_conversations_are_read_back_from_their_windows(spark):
    rng, rows = random.Random(1), []
    for conv in range(12):
        for turn in range(rng.choice([1, 2, 40])):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None, "to\\ol\n"])
            rows.append((conv, turn if conv != 3 else None, role, rng.choice(TEXTS), "x"))
    rows += rows[:5]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat_format.format_windows(turns, budget=400, history=60)
    for r in chat_format.summarise(windows).collect():
        own = sorted(((x[1] is not None, x[1] or 0, x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id))
        loss = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    later = [w for w in windows.collect() if w.window > 0 and w.conv_id % 2 and w.conv_id != 3]
    assert later and all(w.text.startswith("<|im_start|>system\n") and w.new_from > 0 for w in later)
    assert chat_format.format_windows(turns.limit(0)).count() == 0


def test_pages_come_back_from_archives(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a.example/", long), (2, "http://b.example/\r\nX: y", long), (9, None, long), (1, "u", None), (3, "u", ""),
            (4, "u", "same"), (6, "u", "same"), (None, "u", long), (7, "u", "\n" * 5000)]
    path = scratch_path(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int"), path)
    found = web_archive.captures(web_archive.read_records(spark, path)).collect()
    stored = {r.metadata.payload.decode().split()[1] if len(r.metadata.payload.split()) > 1 else None: r for r in found}
    assert len(found) == len(rows) and len(stored) == len(rows)
    for page, _, html in rows:
        got = stored[None if page is None else str(page)]
        revisit = html == long and page in (5, 9)
        assert got.response.record_type == ("revisit" if revisit else "response")
        assert got.response.payload.decode() == ("" if revisit else html or "")
        assert got.response.payload_bytes == len((html or "").encode())
        assert got.request.payload is not None
        assert (":2:" in (got.response.refers_to or "")) == revisit


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 1500)] + 0.2 * rng.normal(size=(1500, 16))
    vectors[200:260] = vectors[200]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [1.0]),
           (2005, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for query, got in by_query.items():
        score = nearest_neighbours._products(vectors[query:query + 1], vectors)[0]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len({x for x, _ in got} & set(best.tolist()))
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and all(s == score[v] for v, s in got)
    assert hits >= 0.9 * 10 * len(by_query)
    few = nearest_neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 1")).collect()
    assert len(few) == 3
    assert nearest_neighbours.nearest(table.limit(0), table).count() == 0


def test_larger_tables_do_not_send_a_query_to_more_leaves():
    vectors = np.random.default_rng(6).normal(size=(16_000, 24))
    few, many = (nearest_neighbours.grow(vectors[:n]).leaves for n in (2_000, 16_000))
    assert 20 <= many <= 1.5 * few


def test_nearest_of_many_copies_and_repeated_ids():
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3_000, 8))
    vectors[rng.permutation(3_000)[:900]] = vectors[5]
    ids = np.sort(rng.choice(2_500, 3_000))
    found = nearest_neighbours._best(ids[:50], vectors[:50], *nearest_neighbours._without_late_copies(ids, vectors, 4), 4, 0)
    want = []
    for query, score in zip(ids[:50], nearest_neighbours._products(vectors[:50], vectors)):
        other = np.flatnonzero(ids != query)
        want += [(query, ids[v], score[v]) for v in other[np.lexsort((ids[other], -score[other]))][:4]]
    assert list(zip(*(c.to_pylist() for c in found.columns[:3]))) == want


def test_pieces_restore_texts_and_do_not_depend_on_chunks(spark):
    model = sentence_pieces.read_model()
    rng = random.Random(8)
    long = " ".join("".join(rng.choice("aehinorst") for _ in range(rng.randrange(1, 9))) for _ in range(400))
    texts = [None, "", " ", "  two  spaces ", "tab\tline\n", "▁ own sign", "日本語𝄞é", long, long.replace(" ", ""), "&&&&&", long + "\n" + long]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, no int")
    whole = {r.doc_id: r.pieces for r in sentence_pieces.encode(docs, model).collect()}
    parts = sentence_pieces.encode(docs, model, chunk=300)
    assert {r.doc_id: r.pieces for r in parts.collect()} == whole
    assert {r.doc_id: r.text for r in sentence_pieces.decode(parts, model).collect()} == dict(enumerate(texts))
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0
