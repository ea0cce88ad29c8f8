"""Alignment of two tokenizers against a plain walk over every text."""

import os
from collections import Counter

from epiframe.llm import crosstok

BYTES, PIECES = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test: texts that tokenizers treat in special ways.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n\n and\ttabs ", "<|endoftext|> <s> <0x41>", "naïve 語 😀 e\u0301",
    "underline \u2581 here", "\x00", " ", "", None, "it's we'll 12345 !!!", "word\u00a0word \x1c x", "a" * 3000, "plain words " * 2000,
]


def plain_alignment(text, tokenizer, model, tokens):
    """Numbers of tokens, groups and linked pairs of one text, found by walking along both sides at once."""
    ids = (tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
    if not text or any(b"".join(side[i] for i in own) != f" {text}".encode() for side, own in zip(tokens, ids)):
        return 0, 0, [], []
    ends = []
    for side, own in zip(tokens, ids):
        at, found = 0, {}
        for n, i in enumerate(own, 1):
            at += len(side[i])
            found[at] = n
        ends.append(found)
    groups, links, before = [], [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        here = ends[0][end], ends[1][end]
        parts = [own[b:h] for own, b, h in zip(ids, before, here)]
        groups.append("|".join(",".join(map(str, p)) for p in parts))
        links.append((parts[0][-1], parts[1][-1]))
        before = here
    return len(ids[0]), len(ids[1]), groups, links


def test_every_document_gets_its_texts_alignment(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    tokens = crosstok.byte_level_tokens(BYTES), crosstok.piece_tokens(PIECES)
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1, "x"), (None, TEXTS[2], 1, "x")]
    rows += [(100 + i, "one very common text", 1, "x") for i in range(300)]
    aligned = {t: plain_alignment(t, tokenizer, model, tokens) for _, t, *_ in rows}
    counts = Counter(link for _, t, *_ in rows for link in aligned[t][3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = []
    for doc_id, text, *_ in rows:
        n_a, n_b, groups, links = aligned[text]
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), ";".join(groups)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a int, digest string")
    got = [tuple(r) for r in crosstok.align_documents(docs, BYTES, PIECES).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(n > 0 for _, n, *_ in got) > 300


def test_an_empty_table(no_docs):
    assert crosstok.align_documents(no_docs, BYTES, PIECES).count() == 0


def test_forgotten_words_change_nothing(monkeypatch):
    tokens = crosstok.byte_level_tokens(BYTES), crosstok.piece_tokens(PIECES)
    texts = [f"word{i % 7} other{i} the end" for i in range(60)]
    whole = crosstok.Aligner(BYTES, PIECES, *tokens).align(texts)
    monkeypatch.setattr(crosstok, "KNOWN_WORDS", 10)
    aligner = crosstok.Aligner(BYTES, PIECES, *tokens)
    pieces = [aligner.align(texts[i : i + 5]) for i in range(0, 60, 5)]
    assert whole[1] == [g for p in pieces for g in p[1]]
    assert whole[0].tolist() == [row for p in pieces for row in p[0].tolist()]
    assert whole[2].tolist() == [link for p in pieces for link in p[2].tolist()]


def test_links_stay_within_the_pairs_known_beforehand():
    pairs = crosstok.possible_pairs([b"ab", b"b", b"c"], [b"b", b"cab", b"x"])
    assert [(p >> 32, p & 0xFFFFFFFF) for p in pairs.tolist()] == [(0, 0), (0, 1), (1, 0), (1, 1)]
