"""The corpus manifest, token counts and vector codes against brute-force
versions, on small rows made up for these tests, odd ones included."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import manifest, token_counts, vector_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string, path string"
#: Made-up texts: odd white space, letters newer than most tables, special strings.
TEXTS = [None, "", " ", "one", "The cat's hat isn't  here.\n\n", "é𠮷ß é ՘x 12٣!", "a" * 5000, " " * 40000,
         "<|endoftext|>x<|endoftext|>", "\x1c\x85  tab\t\tend ", "ABC def " * 700]


def saved(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def documents(n, sources):
    rows = [(i, TEXTS[i % len(TEXTS)], [None, "en"][i % 2], sources(i), i if i % 7 else None, "clash", "clash")
            for i in range(n)]
    return rows + rows[:3] + [(None, "no ID", None, None, None, None, None)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """The root, and each leaf's siblings (left, right) from the leaf up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    paths[i].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes, below = [sha(*[nodes[k] for k in run]) for run in runs], [[i for k in run for i in below[k]] for run in runs]
    return nodes[0], paths


def expected_manifest(rows):
    by = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by.setdefault(row[3], []).append(row)
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in by[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    for source, up in zip(order, above):
        for row, path in zip(by[source], trees[source][1]):
            node, path = leaf(row), path + up
            if row[0] is not None and row[1] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                node = leaf((row[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]), *row[2:]))
            for left, right in path:
                node = sha(left, node, right)
            yield (row[0], leaf(row), trees[source][0], root, sha(*[a + b for a, b in path]), node, node == root)


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(v is not None, v) for v in r])


@pytest.mark.parametrize("n, sources", [(300, lambda i: ["hot", "hot", None, "é", "b"][i % 5]),
                                        (40, lambda i: f"s{i}"), (1, lambda i: None)])
def test_manifest_matches_brute_force(spark, tmp_path, n, sources):
    rows = documents(n, sources)
    got = manifest.dataset_manifest(spark, saved(spark, tmp_path, "documents", rows, DOCS)).collect()
    assert in_order(got) == in_order(expected_manifest(rows))
    assert n < 40 or {r["verified"] for r in got} == {True, False}


def test_manifest_of_nothing(spark, tmp_path):
    assert manifest.dataset_manifest(spark, saved(spark, tmp_path, "documents", [], DOCS)).collect() == []


def test_descent_serves_single_requests(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), F.col("id").alias("rank"), manifest.digest(
        F.col("id").cast("string")).alias("node"))
    forest = manifest.grow(leaves, "nodes")
    starts = forest.roots.withColumn("above", F.array().cast(manifest.PATH))
    asked = spark.createDataFrame([("t", 5, "a"), ("t", 999, "b"), ("t", 1000, "none such")], "tree string, rank long, who string")
    found = {r["who"]: r for r in manifest.descend(forest, starts, asked).withColumn(
        "folded", manifest.folded(F.col("found"))).collect()}
    root, paths = tree([sha(str(i)) for i in range(1000)])
    assert set(found) == {"a", "b"} and {r[c] for r in found.values() for c in ("root", "folded")} == {root}
    assert [tuple(s) for s in found["b"]["path"]] == paths[999] and found["a"]["found"] == sha("5")


def test_token_counts_match_the_library(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    rows = documents(len(TEXTS), lambda i: None)
    got = token_counts.token_counts(spark, saved(spark, tmp_path, "documents", rows, DOCS)).collect()
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    want = [(r[0], len((r[1] or "").encode()), count(r[1]), count(r[1]) > 1024) for r in rows]
    assert in_order(got) == in_order(want)


def test_token_counts_match_the_library_on_random_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library, counter, draw = Tokenizer.from_file(path), token_counts.TokenCounter(path), random.Random(3)
    letters = list("abst're 123!!\t\n") + [" the", "'ll", "<|endoftext|>", " ", "՘", "\U00011de0", "é", "一", "\x00"]
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randrange(30)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_token_counts_of_nothing(spark, tmp_path):
    assert token_counts.token_counts(spark, saved(spark, tmp_path, "documents", [], DOCS)).collect() == []


VECTORS = "vec_id long, embedding array<float>, label int, v string, code string"


def expected_codes(rows):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    parts = np.array([[math.floor(4096 * x) for x in r[1]] for r in rows]).reshape(len(rows), 8, -1)
    books = parts[:16].copy()
    for last in [False] * 6 + [True]:
        distances = ((parts[:, None] - books[None]) ** 2).sum(-1)
        codes = distances.argmin(1)
        for p, k in np.ndindex(8, 0 if last else len(books)):
            if len(chosen := parts[codes[:, p] == k, p]):
                books[k, p] = chosen.sum(0) // len(chosen)
    errors, labels = distances.min(1).sum(1).tolist(), {}
    for r, e in zip(rows, errors):
        labels[r[2]] = labels.get(r[2], 0) + e
    digest = sha(",".join(str(x) for x in books.swapaxes(0, 1).ravel()))
    return [(r[0], "".join(f"{c:02x}" for c in code), e, labels[r[2]], digest) for r, code, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("n", [600, 5])
def test_vector_codes_match_brute_force(spark, tmp_path, n):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(9, 24))
    vectors = (centres[draw.integers(0, 9, n)] + draw.normal(scale=.2, size=(n, 24))).astype("float32").round(1)
    rows = [(i, v.tolist(), [1, 1, None][i % 3], "clash", "clash") for i, v in enumerate(vectors)]
    odd = [None, [None] * 24, [math.nan] * 24, [math.inf] * 24]
    rows = [(-1 - i, v, 1, None, None) for i, v in enumerate(odd)] + rows + rows[3:4]
    got = vector_codes.vector_codes(spark, saved(spark, tmp_path, "embeddings", rows, VECTORS)).collect()
    assert in_order(got) == in_order(expected_codes(rows))


def test_vector_codes_of_nothing_and_of_huge_numbers(spark, tmp_path):
    assert vector_codes.vector_codes(spark, saved(spark, tmp_path / "a", "embeddings", [], VECTORS)).collect() == []
    rows = [(i, [3e38 * (-1) ** i] * 24, 1, None, None) for i in range(20)]
    got = vector_codes.vector_codes(spark, saved(spark, tmp_path / "b", "embeddings", rows, VECTORS)).collect()
    assert len(got) == 20 and {r["error"] for r in got} == {0}


def test_bounds_spare_scans_and_change_nothing():
    draw = np.random.default_rng(1)
    parts = draw.normal(size=(12, 8, 4))[draw.integers(0, 12, 3000)] + draw.normal(scale=.05, size=(3000, 8, 4))
    parts = np.floor(parts * 4096).astype(np.int64)
    books, memory, scanned = vector_codes.Codebooks([parts[:16].swapaxes(0, 1).copy()]), None, []
    for _ in range(6):
        memory, n = vector_codes.assign(parts, memory, books)
        assert (memory["code"] == vector_codes.assign(parts, None, books)[0]["code"]).all()
        sums = vector_codes.sums_of(parts, memory["code"])
        count = np.maximum(sums[..., :1], 1)
        books.history.append(np.where(sums[..., :1] > 0, sums[..., 1:] // count, books.history[-1]))
        scanned.append(n)
    assert scanned[0] == 8 * 3000 and scanned[-1] < scanned[0] / 4
