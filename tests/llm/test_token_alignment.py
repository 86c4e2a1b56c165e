"""Alignment of two tokenizers against a plain walk over the texts' bytes."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalyard.llm import token_alignment
from signalyard.llm.sentence_pieces import read_model


def tokens_by_hand(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = token_alignment.byte_signs()
    out = {}
    for i, text in texts:
        text = text or ""
        a = [(x, len([signs[c] for c in first.id_to_token(x)])) for x in first.encode(" " + text).ids] if text else []
        b = []
        for x in second.encode(text) if text else []:
            piece = second.id_to_piece(x)
            b.append((x, bytes([int(piece[3:-1], 16)]) if second.is_byte(x) else piece.replace("▁", " ").encode()))
        same = b"".join(x for _, x in b) == (" " + text).encode()
        out[i] = (a, [(x, len(y)) for x, y in b]) if same else ([], [])
    return out


def by_hand(texts):
    links, groups = {}, {}
    for i, sides in tokens_by_hand(texts).items():
        spans = []
        for side in sides:
            at, own = 0, []
            for x, size in side:
                own.append((x, at, at + size))
                at += size
            spans.append(own)
        a, b = spans
        links[i] = [(x, y) for x, s, e in a for y, t, f in b if max(s, t) < min(e, f)]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups[i] = ";".join("|".join(",".join(str(x) for x, _, e in side if start < e <= end) for side in (a, b))
                             for start, end in zip([0, *ends], ends))
        links[i] = (len(a), len(b), len(ends), links[i])
    count = Counter(pair for *_, own in links.values() for pair in own)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return {i: (n_a, n_b, n_groups, len(own), sum(count[x] == highest[x[1]] for x in own), sum(count[x] for x in own), groups[i])
            for i, (n_a, n_b, n_groups, own) in links.items()}


@pytest.mark.parametrize("most, part", [(1_000_000, 50_000), (30, 40)])
def test_groups_and_links_equal_those_of_a_plain_walk(spark, monkeypatch, most, part):
    monkeypatch.setattr(token_alignment, "MOST", most)
    monkeypatch.setattr(token_alignment, "_PART", part)
    monkeypatch.setattr(token_alignment, "_TOKENS", 300)
    rng = random.Random(most)
    alphabet = ["hello", " ", "  ", "\n", "\t", "Köln", "don't", "12345", "é", "\U0001d11e", "</s>", "<|endoftext|>", "日本", "...",
                "unbelievable", "\0", "\xa0", "aaaaaaa", " the", "'ll"]
    texts = [None, "", " ", "▁ is not spelt by the pieces", "<s>", "x" * 700]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [" ".join(rng.choice(["some", "plain", "words", "follow", "7", "here,"]) for _ in range(200))] * 3
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in rows], "doc_id long, text string, a int, b string, best double")
    found = token_alignment.align(docs, read_model(name="byte_bpe_50k.json"), read_model()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == by_hand(rows)
    assert len(found) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, read_model(name="byte_bpe_50k.json"), read_model()).count() == 0
