"""Aligned tokens, moved middles and the pivot search against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quarry.llm import fill_middle, jobs, packing, pivot_search, token_alignment
from tests.conftest import write_tables

TEXTS = [None, "", "a", " ", "  two  spaces ", "\n\n", "<|endoftext|> <s> as text", "the mark ▁ here",
         "naïve café 日本語 \U0001F642\U0001F642", "word " * 50, " " * 3000, "x\ny\tz", "\0 nul",
         "the same words come back, the same words come back", "the same words come back"]
# ``a_ids`` and ``links`` are columns that the operators make themselves; here they are just extra.
SCHEMA = "doc_id bigint, text string, a_ids string, links string"


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def _plain_groups(files):
    """Groups of a text's tokens by walking along both encodings of the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_buffer(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in prints]
    byte_of = {chr(x): x for x in prints} | {chr(256 + i): x for i, x in enumerate(others)}
    a_bytes = {i: bytes(byte_of.get(c, 0) for c in t)
               for t, i in json.loads(files[0])["model"]["vocab"].items()}
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
               else b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(b))]

    def groups(text):
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        spelled = [b"".join(x[i] for i in ids) for x, ids in ((a_bytes, left), (b_bytes, right))]
        if not text or spelled != [(" " + text).encode()] * 2:
            return []
        out, ends, i, k = [([], [])], [0, 0], 0, 0
        while i < len(left) or k < len(right):
            if ends[0] == ends[1] and out[-1][0]:
                out.append(([], []))
            if ends[0] <= ends[1]:
                out[-1][0].append(left[i])
                ends[0] += len(a_bytes[left[i]])
                i += 1
            else:
                out[-1][1].append(right[k])
                ends[1] += len(b_bytes[right[k]])
                k += 1
        return out
    return groups


@pytest.mark.parametrize("pairs, memory", [(1 << 21, 1 << 20), (7, 3)])
def test_alignment_equals_walking_along_both_encodings(spark, workdir, files, monkeypatch, pairs, memory):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "MEMORY", memory)
    groups = {i: _plain_groups(files)(t) for i, t in enumerate(TEXTS)}
    counts = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    _docs(spark).write.parquet(f"{workdir}/documents.parquet")
    rows = jobs.aligned_tokens(spark, workdir).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = groups[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in own]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert tuple(r) == (
            r.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(spelled.encode()).hexdigest() if own else "")
    assert not groups[7] and len(groups[13]) > 5


def test_aligned_columns_give_the_ids_back(spark, files):
    aligned = token_alignment.align_tokens(_docs(spark), *files)
    unpacked = {r.doc_id: [np.frombuffer(x, "<i4") for x in r[1:]] for r in aligned.collect()}
    a_ids, b_ids, a_sizes, b_sizes = unpacked[9]
    assert a_ids.tolist() == packing.encode_bytes(files[0], " " + TEXTS[9], special=False).tolist()
    assert a_sizes.sum() == len(a_ids) and b_sizes.sum() == len(b_ids) and len(a_sizes) == len(b_sizes)
    assert token_alignment.align_tokens(_docs(spark).limit(0), *files).count() == 0


def test_very_long_white_space_is_encoded(files):
    assert len(packing.encode_bytes(files[0], " " * 1_000_000)) > 0
    assert packing.encode_bytes(files[0], "a<|endoftext|>").tolist()[-1] == 50256
    assert 50256 not in packing.encode_bytes(files[0], "a<|endoftext|>", special=False)


# ------------------------------------------------------------------ middles


def _plain_middle(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, change, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or change % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(text), "plain", None, None, text
    if order % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_equal_plain_cutting_and_texts_come_back(spark):
    texts = TEXTS * 8 + ["<P", "has <M> in it", "ends in <", "\U0001F642a" * 30_000, "ab" * 9000 + "é" * 9000]
    moved = fill_middle.fill_in_middle(_docs(spark, texts))
    rows = moved.select("*", fill_middle.restored_text().alias("restored")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:] == (*_plain_middle(r.doc_id, texts[r.doc_id]), texts[r.doc_id] or "")
    assert fill_middle.fill_in_middle(_docs(spark).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 8192, 8193, 60_000])
def test_rank_index_is_exact_where_steps_change(size):
    steps = np.where(np.arange(size) < size // 2, 1, np.random.default_rng(size).integers(1, 5, size))
    positions = np.cumsum(steps)
    index = fill_middle.RankIndex(positions)
    assert (index.positions(np.arange(size)) == positions).all()
    assert index.lines.shape[1] <= 1 + size // 200


# ------------------------------------------------------------------ vectors


def _plain_search(rows, k=5):
    good = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, q in good:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i)
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("kind, scale", [("float", 1.0), ("double", 1e3), ("double", 1e6)])
def test_search_equals_comparing_all(spark, workdir, monkeypatch, kind, scale):
    monkeypatch.setattr(pivot_search, "RING", 16)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (scale * (centres[i % 6] + rng.normal(size=8) / 9)).astype("f4").tolist())
            for i in range(400)]
    rows += [(i, rows[100][1]) for i in range(400, 520)]  # a vector with many copies
    rows += [(550, None), (551, [1.0, None] * 4), (600, [float("nan")] * 8), (650, [float("inf")] * 8),
             (700, [0.0] * 8), (750, [1.0, 2.0]), (None, [1.0] * 8), (800, [])]
    write_tables(spark, workdir, embeddings=(
        [(i, v, 1) for i, v in rows], f"vec_id bigint, embedding array<{kind}>, score int"))
    found = jobs.nearest_vectors(spark, workdir).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == _plain_search(rows)


def test_search_among_few_or_no_vectors(spark, workdir):
    schema = "vec_id bigint, embedding array<float>"
    for name, rows in (("none", []), ("bad", [(0, None)]), ("two", [(0, [1.0]), (1, [2.0])])):
        vectors = spark.createDataFrame(rows, schema)
        index = pivot_search.build_index(vectors, f"{workdir}/{name}")
        assert sorted(map(tuple, index.search(vectors, 5).collect())) == (
            [(0, 1, 1, 131072), (1, 1, 0, 131072)] if name == "two" else [])
