"""Token counts and token alignment against the tokenizers' own results on whole texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from civitas.llm import alignment, jobs, token_counts

# Made up for the test: gaps, special strings, blocks' marks, rare letters and texts that a tokenizer changes.
TEXTS = [None, "", " ", "   \n ", "one", " one", "two  blanks   three", "It's 12,345.67€ — the end\n\n\n next\t x ", "a <|endoftext|> b <s> c</s>",
         "ends <|endoftext|>", "block ▁ mark", "no break   wide 　 space", "日本語のテキスト です", "ƛԯԱ ა ᏸ ꟍꟍ xᲉy 𐵀 z", "é é Žuto ñ",
         "same text here", "same text here", "x" * 5000, "word " * 4000, "emoji 👩‍👩‍👧 ok", "\x1c! \x1d ? \x85 a", "ＦＵＬＬ width"]


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(3)
    mixed = ["".join(rnd.choices("ab c\n dé  .,'s12Ж日", k=rnd.randint(1, 60))) for _ in range(300)]
    return TEXTS + mixed


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, links int, n_best int, _l int")


def test_token_counts_equal_the_tokenizer(docs, texts):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(docs, path, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 100), text
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_entries_that_merge_to_themselves_are_whole():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    whole = token_counts.whole_tokens(tokenizer)
    assert " the" in whole and len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in tokenizer.encode_batch(sorted(whole), add_special_tokens=False))



def _by_hand(bpe: Tokenizer, piece: sentencepiece.SentencePieceProcessor, text: str | None):
    """Tokens with their byte ranges, groups and links of one text, found byte by byte."""
    a_ids = bpe.encode(f" {text}", add_special_tokens=False).ids if text else []
    b_ids = piece.encode(text) if text else []
    names = [piece.id_to_piece(i) for i in b_ids]
    b_bytes = [bytes([int(n[3:5], 16)]) if n.startswith("<0x") and len(n) == 6 else n.replace("▁", " ").encode() for n in names]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    of_a = [k for k, i in enumerate(a_ids) for _ in bpe.id_to_token(i)]
    of_b = [k for k, b in enumerate(b_bytes) for _ in b]
    links = sorted(set(zip(of_a, of_b)))
    groups, now = [], ([], [])
    for at, (x, y) in enumerate(zip(of_a, of_b)):
        if not now[0] or now[0][-1] != x:
            now[0].append(x)
        if not now[1] or now[1][-1] != y:
            now[1].append(y)
        last = at + 1 == len(of_a)
        if last or (of_a[at + 1] != x and of_b[at + 1] != y):
            groups.append(now)
            now = ([], [])
    return a_ids, b_ids, groups, links


def test_alignment_matches_a_walk_over_all_bytes(docs, texts):
    a_path, b_path = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    bpe, piece = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    bpe.encode_special_tokens = True
    found = [_by_hand(bpe, piece, t) for t in texts]
    counts = collections.Counter((a[x], b[y]) for a, b, _, links in found for x, y in links)
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    aligned = alignment.align_tokens(docs, a_path, b_path)
    for share in (1e-5, 0.01, 2.0):
        got = {r["doc_id"]: r for r in alignment.add_agreement(aligned, piece.get_piece_size(), heavy_share=share).collect()}
        assert len(got) == len(texts)
        for i, (a, b, groups, links) in enumerate(found):
            ids = [counts[a[x], b[y]] for x, y in links]
            text = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h) for g, h in groups)
            want = (len(a), len(b), len(groups), len(links), sum(n == most[b[y]] for n, (_, y) in zip(ids, links)), sum(ids),
                    hashlib.sha256(text.encode()).hexdigest() if text else "")
            assert tuple(got[i][c] for c in (*alignment.COUNTS, "n_best", "count_sum", "groups_sha256")) == want, texts[i]
    assert alignment.add_agreement(aligned.limit(0), piece.get_piece_size()).count() == 0


def test_alignment_jumps_and_resolves():
    rnd = random.Random(5)
    for _ in range(200):
        size = rnd.randint(1, 80)
        cut = lambda share: sorted({size, *(i for i in range(1, size) if rnd.random() < share)})
        a, b = cut(rnd.random()), cut(rnd.random())
        more_a, more_b = alignment.align(a, b)
        common = len(set(a) & set(b))
        assert len(more_a) == len(a) - common and len(more_b) == len(b) - common
        starts_a, starts_b = [0, *a[:-1]], [0, *b[:-1]]
        assert all(starts_a[i] < b[j] and starts_b[j] < a[i] for i, j in more_a + more_b)


def test_jobs_cover_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.document_token_counts(spark, folder).count() == n == jobs.aligned_tokens(spark, folder).count()
