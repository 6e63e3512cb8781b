"""Whitening, token files and dataset manifests on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest, token_files, whitening
from tidemark.llm.tokens import word_tokenizer

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
DOCS = "doc_id long, source string, text string, at long, n long, hash string, ids string"


# -- Whitening -----------------------------------------------------------------------------


def covariance(x):
    centred = x - x.mean(0)
    return centred.T @ centred / len(x)


@pytest.mark.parametrize("kind", ["plain", "flat", "equal", "graded"])
def test_directions_match_a_full_decomposition(kind):
    draw = np.random.default_rng(3)
    x = {
        "plain": lambda: draw.normal(size=(400, 30)),
        "flat": lambda: draw.normal(size=(400, 3)) @ draw.normal(size=(3, 30)),
        "equal": lambda: np.vstack([np.eye(6), -np.eye(6)]),
        "graded": lambda: draw.normal(size=(90, 30)) * 2.0 ** np.arange(30),
    }[kind]()
    x = x - x.mean(0)
    values, directions = whitening.principal_directions(whitening.triangle(x), 5)
    exact = np.linalg.svd(x, compute_uv=False) ** 2
    assert len(values) == min(5, 3 if kind == "flat" else 5)
    assert np.allclose(values, exact[: len(values)], rtol=1e-12)
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-10
    assert np.linalg.norm(x.T @ (x @ directions) - directions * values) < 1e-11 * exact[0]


def test_whitening_fits_distinct_vectors_and_keeps_every_row(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(v) for v in row] for row in draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e300] * 6]
    rows = [(i, v, 0) for i, v in enumerate(vectors + [vectors[0]] * 50 + odd)] + [(None, vectors[1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(40)
    got = whitening.whiten(frame, components=4).collect()
    x = np.floor(256 * np.array(vectors)).astype("int64")
    assert len(got) == 4 * 351 and {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-10
    values, axes = np.linalg.eigh(covariance(x.astype(float)))
    by_row = defaultdict(dict)
    for r in got:
        by_row[r.vec_id][r.component] = r
    white = np.array([[by_row[i][k].whitened for k in (1, 2, 3, 4)] for i in range(300)])
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.abs(covariance(white) - np.eye(4)).max() < 1e-10
    assert np.allclose([by_row[0][k].explained for k in (1, 2, 3, 4)], values[::-1][:4] / values.sum())
    for i in (0, 7):
        assert int(by_row[i][1].deviation) == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
    assert by_row[300][1].whitened == by_row[0][1].whitened and by_row[None][1].whitened == by_row[1][1].whitened


def test_whitening_without_variance_is_empty(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0


# -- Token files ---------------------------------------------------------------------------


def test_ranks_of_every_length_survive_a_round_trip():
    draw = np.random.default_rng(5)
    for n in (0, 1, 3, 4, 1001):
        ranks = (draw.integers(0, 2**32, n, dtype="uint64") >> draw.integers(0, 32, n, dtype="uint64")).astype("<u4")
        control, data = token_files.encode_ranks(ranks)
        assert len(control) == -(-n // 4) and np.array_equal(token_files.decode_ranks(control, data, n), ranks)


@needs_tokenizer
def test_token_files_give_back_what_the_tokenizer_gave(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PART_IDS", 20_000)
    draw = random.Random(6)
    words = ["don't", "ÀÉ", "ét́", "naïve", "42nd", "<|endoftext|>x", "ΣΑΣ", "中文字", "a\x1cb", "İ", "ẞ", " b", "plain", "words,", "!!"]
    gaps = [" ", "\n\n", "\t", "\x0b", " ", " ́"]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(400))) for _ in range(200)]
    rows = [(i * 7 % 200, None, t, 1, 1, None, None) for i, t in enumerate(texts)]
    rows += [(None, None, "no id", 1, 1, None, None)] * 2 + [(500, None, None, 1, 1, None, None), (501, None, "", 1, 1, None, None), (502, None, "long word " * 30000, 1, 1, None, None)]
    frame = spark.createDataFrame(rows, DOCS).repartition(5)
    tokenizer = Tokenizer.from_file(word_tokenizer())
    whole = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    start, expected = 0, []
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole(row[2])
        expected.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    read = token_files.through_token_files(frame, word_tokenizer(), 1, f"{scratch}/files")
    got = sorted(map(tuple, read.select("doc_id", "start", "n_tokens", F.crc32("ids")).collect()), key=lambda r: r[1])
    assert got == expected
    files = [f for f in os.listdir(f"{scratch}/files") if f.endswith(".ids")]
    assert len(files) > 1 and sum(os.path.getsize(f"{scratch}/files/{f}") for f in files) < 1.6 * start + 12 * len(rows) + 24 * len(files) * 2


@needs_tokenizer
def test_no_documents_give_no_token_files(spark):
    assert token_files.through_token_files(spark.createDataFrame([], DOCS), word_tokenizer(), 1).count() == 0


# -- Manifest ------------------------------------------------------------------------------


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def proofs_of(leaves):
    """Root of a tree, and the siblings of each leaf level by level."""
    level, groups, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        parents, merged = [], []
        for a in range(0, len(level), 16):
            run = level[a : a + 16]
            for k in range(len(run)):
                for i in groups[a + k]:
                    proofs[i].append("".join(run[:k] + run[k + 1 :]))
            parents.append(digest(*run))
            merged.append(sum(groups[a : a + 16], []))
        level, groups = parents, merged
    return level[0], proofs


def check_manifest(spark, rows, partitions):
    frame = spark.createDataFrame(rows, DOCS).repartition(partitions)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.merkle_proofs(frame, ["doc_id", "source", "text"], ["doc_id", "source", changed]).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, leaf_of(*r[:3]), r))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: proofs_of([leaf for *_, leaf, _ in sorted(by_source[s], key=lambda x: x[:3])]) for s in sources}
    root, upper = proofs_of([trees[s][0] for s in sources])
    expected = []
    for s, above in zip(sources, upper):
        for (*_, leaf, r), proof in zip(sorted(by_source[s], key=lambda x: x[:3]), trees[s][1]):
            broken = r[0] is not None and r[0] % 5 == 0 and r[2] is not None and r[2] != r[2].lower()
            expected.append((r[0] or -1, leaf, trees[s][0], root, "".join(proof + above), not broken))
    found = [(r.doc_id or -1, r.leaf, r.subroot, r.root, "".join(p["before"] + p["after"] for p in r.proof), r.verified) for r in got]
    assert sorted(found) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_proofs_match_a_plain_tree(spark):
    text = lambda i: None if i % 11 == 0 else f"Text é {i}" * (i % 3)
    rows = [(i, "hot" if i % 3 else f"s{i % 60}", text(i), 1, 1, "h", None) for i in range(1, 900)]
    rows += [(2000 + i, None, "x", 1, 1, None, None) for i in range(17)] + [(None, "hot", "A", 1, 1, None, None)] * 2 + [(3000, "Zürich", "ONE", 1, 1, None, None)]
    check_manifest(spark, rows, 7)


@pytest.mark.parametrize("count", [1, 2, 16, 17])
def test_proofs_of_one_source(spark, count):
    check_manifest(spark, [(i + 1, "s", "Aa", 1, 1, None, None) for i in range(count)], 2)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], DOCS), ["doc_id", "text"]).count() == 0
