"""Clustering, token counts and importance resampling against brute force and the tokenizer library."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import importance_sample, jobs, token_counts, vector_clusters

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- centroid clustering --

def clustered_by_hand(rows, k, rounds, seed=1):
    """Plain k-means with integer means over ``(id, vector)``."""
    draw = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [list(v) for _, v in sorted(rows, key=draw)[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centroids)), key=lambda i: (square(v, centroids[i]), i)) for _, v in rows]
    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(rows, found) if c == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, c, square(v, centroids[c])) for (i, v), c in zip(rows, assign())), centroids


@pytest.mark.parametrize("spread", [3, 60, 5000])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = random.Random(spread)
    middles = [[rng.randint(-50, 50) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.randint(-spread, spread) for x in rng.choice(middles)]) for i in range(900)]
    rows += [(900 + i, [7, 7, 7, 7, 7]) for i in range(300)]  # copies
    vectors = spark.createDataFrame(rows, "id long, vector array<bigint>").repartition(4)
    found, centroids = vector_clusters.clustered(vectors, 5, k=8)
    expected, middles = clustered_by_hand(rows, 8, 3)
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == (expected, middles)


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1, 2]), (2, [1, None]), (3, None), (4, []), (5, [1, 2, 3]), (6, [1 << 40, 0]), (7, [-5, 9])]
    vectors = spark.createDataFrame(rows, "id long, vector array<bigint>")
    found, centroids = vector_clusters.clustered(vectors, 2)
    assert sorted(row.id for row in found.collect()) == [1, 7] and len(centroids) == 2
    found, centroids = vector_clusters.clustered(vectors.where("id = 3"), 2)
    assert found.count() == 0 and len(centroids) == 0


def test_intervals_hold_the_distance():
    rng = np.random.default_rng(3)
    vectors, centroids = rng.integers(-99, 99, (500, 7)), rng.integers(-99, 99, (4, 7))
    bounds = np.sort(rng.integers(-99, 99, (7, 15)), axis=1)
    cells = vector_clusters.unpack_cells(vector_clusters.pack_cells(vectors, bounds), 7)
    low = np.concatenate([np.full((7, 1), -99), bounds], axis=1)
    high = np.maximum(np.concatenate([bounds - 1, np.full((7, 1), 98)], axis=1), low)
    least, greatest = (t[cells + np.arange(7) * 16].sum(axis=1) for t in vector_clusters.distance_tables(centroids, low, high))
    exact = vector_clusters.distances(vectors, centroids)
    assert (least <= exact).all() and (exact <= greatest).all()


def test_embedding_clusters_report_their_inertia(spark, odd):
    rows = jobs.vector_groups(spark, odd).collect()
    vectors = [(r.vec_id, [math.floor(64 * x) for x in r.embedding])
               for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
               if r.embedding is not None and len(r.embedding) == 64
               and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, centroids = clustered_by_hand(vectors, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == expected
    per_cluster = Counter()
    for _, cluster, distance in expected:
        per_cluster[cluster] += distance
    for r in rows:
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (
            per_cluster[r.cluster], sum(per_cluster.values()), digest)


# -- token counts --

def mixed_texts():
    """Random mixtures of letters, marks, white space, word endings and special tokens."""
    rng = random.Random(1)
    parts = [*"aAbBéÉßΣςİ '’s \t\n\x0b\x1c\x85\xa0　中かな각🎉1²Ⅷ_-#\0Ж", "<|endoftext|>", "'s", "'re", "'LL", "'ll", "''",
             "the", "ing", "  ", "aaaaaa", "=====", "     ", "\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += ["".join(chr(rng.randrange(32, 0x2000)) for _ in range(200)) for _ in range(50)]
    texts += ["".join(rng.choices("abcdefXYZ0123456789+/", k=400)) for _ in range(50)]
    return texts + ["", " ", "ab" * 50_000, "a" * 3000, " " * 3000, "\n" * 999 + "x", "word and. " * 60_000]


@pytest.mark.parametrize("steps", [None, 500])
def test_counts_equal_the_library(steps):
    with open(TOKENIZER, encoding="utf-8") as file:
        counter = token_counts.TextCounter(file.read(), steps)
    library, texts = Tokenizer.from_file(TOKENIZER), mixed_texts()
    expected = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert counter.count(texts).tolist() == expected


def test_counted_documents(spark, sf001, odd):
    library = Tokenizer.from_file(TOKENIZER)
    for folder in (sf001, odd):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = []
        for doc_id, text in texts:
            n = len(library.encode(text or "", add_special_tokens=False).ids)
            expected.append((doc_id, len((text or "").encode()), n, n > 1024))
        key = lambda row: (row[0] is not None, row)
        assert sorted(map(tuple, jobs.document_tokens(spark, folder).collect()), key=key) == sorted(expected, key=key)


# -- importance resampling --

def features_by_hand(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_run_hashes_equal_those_of_their_text():
    rng, tables = random.Random(1), importance_sample._shift_tables()
    for _ in range(300):
        text = "".join(rng.choices("abcXYZ 09é\n.中-", k=rng.randint(0, 200)))
        n, features = importance_sample.feature_buckets(text, 3, 10_000, tables)
        assert (n, features.tolist()) == features_by_hand(text, 3)


def drawn_by_hand(docs, target, longest=1):
    s, t = (Counter(f for _, text in rows for f in features_by_hand(text, longest)[1]) for rows in (docs, target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    rows = []
    for doc_id, text in docs:
        n, features = features_by_hand(text, longest)
        h = int(hashlib.sha256(f"2024:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n >= 20, doc_id, len(features), weight, score))
    drawn = sum(row[0] for row in rows) * 10 // 100
    rows.sort(key=lambda row: (not row[0], -row[4], row[1] is not None, row[1] or 0))
    return [(*row[1:], place if place <= drawn else None) for place, row in enumerate(rows, 1)]


def test_draw_equals_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        docs, target = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                        for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        found = [tuple(r) for r in jobs.target_like_documents(spark, folder).collect()]
        key = lambda row: tuple((x is not None, x or 0) for x in row)
        assert sorted(found, key=key) == sorted(drawn_by_hand(docs, target), key=key)


def test_draw_with_runs_of_words_and_odd_tables(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(["ab", "cd", "éf", "x1", "Q"], k=rng.randint(0, 60)))) for i in range(200)]
    docs += [(7, docs[7][1]), (7, docs[7][1]), (None, None), (None, "a b " * 30)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rank", "text AS bucket")
    target = spark.createDataFrame([("ab ab cd",), (None,)], "text string")
    found = [tuple(r) for r in importance_sample.ranked_by_importance(table, target, longest=2).collect()]
    ranked = sorted(row for row in found if row[4])
    assert ranked == sorted(row for row in drawn_by_hand(docs, [(0, "ab ab cd")], 2) if row[4])
    assert importance_sample.ranked_by_importance(table.limit(0), target).count() == 0
    assert importance_sample.ranked_by_importance(table, target.limit(0)).count() == len(docs)
