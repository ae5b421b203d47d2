"""Token alignment against comparing every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitalis.llm import token_alignment
from vitalis.llm.tokens import byte_tokenizer

TEXTS = [
    None, "", " ", "\n\n\n", "one", " two  spaces ", "été ñandú schön 中文字符 🙂🙂", "low▁line", "a<|endoftext|>b <s> </s>",
    "x" * 3000, "ab\tcd\r\nef\x00gh", " ".join(random.Random(3).choices(["lorem", "ipsum,", "dolor", "SIT", "42"], k=3000)),
    "中" * 2000, "\n" * 2500, "one",
]


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = {i: t for t, i in byte_tokenizer(folder, False).ranks.items()}
    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append(([], [], 0, ""))
            continue
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        pieces = [b_side.id_to_piece(i) for i in b]
        a_ends = np.cumsum([len(spelled[i]) for i in a]).tolist()
        b_ends = np.cumsum([1 if b_side.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces)]).tolist()
        links, last = [], 0
        for i, end in enumerate(a_ends):
            start = a_ends[i - 1] if i else 0
            while last and (b_ends[last - 1] > start):
                last -= 1
            while b_ends[last] <= start:
                last += 1
            for j in range(last, len(b)):
                if (b_ends[j - 1] if j else 0) >= end:
                    break
                links.append((a[i], b[j]))
        groups, x, y = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[x:p])) + "|" + ",".join(map(str, b[y:q])))
            x, y = p, q
        found.append((a, b, len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    counts = Counter(link for f in found for link in f[-1] if f[0])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (len(f[0]), len(f[1]), f[2], len(f[4]), sum(counts[x] == most[x[1]] for x in f[4]), sum(counts[x] for x in f[4]), f[3])
        if f[0] else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


@pytest.mark.parametrize("common_pairs, stride", [(1_000_000, 512), (50, 7)])
def test_alignment(spark, common_pairs, stride):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, n_a int").repartition(3)
    aligned = token_alignment.align_tokens(docs, stride=stride).checkpoint()
    scored = token_alignment.score_links(aligned, 32_000, common_pairs)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in scored.collect()}
    for i, want in enumerate(brute_force(TEXTS)):
        assert got[i] == want, TEXTS[i]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_links(token_alignment.align_tokens(docs).checkpoint(), 32_000).count() == 0
