import itertools

import numpy as np

from capwise.llm import chunks


def test_run_hashes_tell_every_order_apart():
    for n in (2, 3, 5, 6):
        found = {int(chunks.runs_of(chunks.mix(np.array(p, np.uint64)), n)[0]) for p in itertools.permutations(range(n))}
        assert len(found) == len(list(itertools.permutations(range(n))))


def test_sliding_minimum_and_word_bounds():
    values = np.random.default_rng(1).integers(0, 99, 50).astype(np.uint64)
    for width in (1, 2, 3, 7, 50, 51):
        assert chunks.sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(50 - width + 1)]
    data = np.frombuffer(b" ab  c\n\xc3\xa9 ", np.uint8)
    assert [x.tolist() for x in chunks.bounds(data)] == [[1, 5, 7], [3, 6, 9]]


def test_buckets_follow_the_size_of_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([("é" * 500,), (None,), ("a" * 3001,)], "text string")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert chunks.buckets_for(docs) == chunks.buckets_for(docs.limit(0)) == least
    monkeypatch.setattr(chunks, "BUCKET_BYTES", 100)
    assert chunks.buckets_for(docs) == 41
