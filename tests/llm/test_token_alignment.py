"""Alignment of two tokenizers against plain Python and the tokenizers themselves."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snaplake.llm import jobs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_letters():
    """The letter of each byte in a byte-level vocabulary: itself if it can be seen, else the next free one from 256."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in seen]
    return {chr(i): i for i in seen} | {chr(256 + n): i for n, i in enumerate(hidden)}


def expected(texts):
    """texts: (id, text) of each row."""
    a, b, letters = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_letters()
    a.encode_special_tokens = True
    rows, having = [], Counter()
    for i, text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        bytes_a = [bytes(map(letters.get, a.id_to_token(t))) for t in ids_a]
        pieces = [b.id_to_piece(t) for t in ids_b]
        bytes_b = [bytes.fromhex(p[3:5]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, at = defaultdict(lambda: ([], [])), sorted(set(ends_a) & set(ends_b))
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for token, end in zip(ids, ends):
                groups[next(e for e in at if e >= end)][side].append(token)
        groups = [groups[e] for e in at]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        having.update(links.keys())
        rows.append((i, len(ids_a), len(ids_b), groups, links))
    best = defaultdict(int)
    for (x, _), n in having.items():
        best[x] = max(best[x], n)
    for i, n_a, n_b, groups, links in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (i, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if having[p] == best[p[0]]),
               sum(n * having[p] for p, n in links.items()), sha256(text.encode()).hexdigest() if text else ""), text


def test_alignment_of_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    rows = jobs.align_tokenizers(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, rows)) == sorted(row for row, _ in expected([(d.doc_id, d.text) for d in docs]))


def test_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "tab\tand\r\nline", "naïve café — “quoted” 東京都 🙂🙂", "<|endoftext|> <s> </s> <unk>", "▁low",
             "ﬁ ① ½", "a" * 3_000, "1234567890" * 40, "x\0y", "<0x41>", "same text", "same text", "é é", "don't I'LL we've"]
    table = [(None if i == 5 else i % 15, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(table, "doc_id long, text string, chunk string, n_a int")
    want = list(expected([row[:2] for row in table]))
    rows = token_alignment.score_alignment(docs, *FILES).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(repr(row) for row, _ in want)
    written = token_alignment.align_tokens(docs, *FILES).collect()
    assert sorted(repr((*r[:5], r.groups)) for r in written) == sorted(repr((*row[:5], text)) for row, text in want)
    assert token_alignment.score_alignment(docs.limit(0), *FILES).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_find_every_common_end(piece):
    random = np.random.default_rng(piece)
    for size in (0, 1, 5, 400):
        a, b = (np.unique(random.integers(0, 2 * size + 1, size)) for _ in range(2))
        in_a, in_b = token_alignment.common_ends(a, b, piece)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
        cuts = np.add(*token_alignment.merge_cuts(a, b, piece))
        assert (np.diff(cuts) <= piece).all() and cuts[-1] == len(a) + len(b)
