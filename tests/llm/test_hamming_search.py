import random

from adledger.llm.hamming_search import nearest_codes, sign_codes


def test_equals_brute_force_with_ties_and_repeated_codes(spark):
    rng = random.Random(4)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(300)]
    codes += [codes[0]] * 40 + [codes[1] ^ (1 << i) for i in range(20)]
    rows = spark.createDataFrame([*enumerate(codes), (9999, None)], "vec_id long, code long")
    found = nearest_codes(rows, rows.where("vec_id % 20 = 0"), k=5, block_rows=100, query_rows=7).collect()
    for q in range(0, len(codes), 20):
        near = sorted(((codes[q] ^ c) & (2**64 - 1)).bit_count() * 10_000 + i for i, c in enumerate(codes) if i != q)
        want = [(rank + 1, x % 10_000, x // 10_000) for rank, x in enumerate(near[:5])]
        assert sorted((r["rank"], r.vec_id, r.distance) for r in found if r.query_id == q) == want


def test_vectors_longer_than_a_word_are_compared_whole(spark):
    rng = random.Random(8)
    vectors = [[rng.choice([-1.0, 1.0]) for _ in range(300)] for _ in range(60)]
    vectors += [v[:70] + [-x for x in v[70:]] for v in vectors[:20]]  # alike in the first 70 components only
    codes = sign_codes(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>"))
    found = nearest_codes(codes, codes.where("vec_id < 10"), k=4, block_rows=50, query_rows=3).collect()
    for q in range(10):
        near = sorted((sum(a != b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        want = [(rank + 1, i, distance) for rank, (distance, i) in enumerate(near[:4])]
        assert sorted((r["rank"], r.vec_id, r.distance) for r in found if r.query_id == q) == want


def test_repeated_rows_count_once(spark):
    rows = spark.createDataFrame([(i % 30, i % 30, "x") for i in range(60)], "vec_id long, code long, distance string")
    found = nearest_codes(rows, rows.where("vec_id = 0"), k=10).collect()
    assert len({r.vec_id for r in found}) == len(found) == 10


def test_few_and_no_codes(spark):
    rows = spark.createDataFrame([(1, 5), (2, 7), (3, 0)], "vec_id long, code long")
    assert nearest_codes(rows, rows, k=10).count() == 6
    assert nearest_codes(rows.limit(0), rows.limit(0)).collect() == []


def test_sign_codes_of_odd_vectors(spark):
    vectors = [(1, [1.0] + [0.0] * 62 + [2.0]), (2, None), (3, [None, 1.0]), (4, [])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    assert {r.vec_id: r.code for r in sign_codes(rows).collect()} == {1: [1 - (1 << 63)], 3: [2], 4: [0]}
