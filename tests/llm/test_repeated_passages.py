"""Removal of repeated passages compared with a dictionary of all strings, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from linkpulse.llm import jobs, repeated_passages


def plain_removal(texts, length):
    """Removed runs and remaining bytes of each text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    for text in data:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(byte for byte, off in zip(text, gone) if not off)
        yield len(text), sum(gone), sum(a < b for a, b in zip(b"\0" + gone, gone)), hashlib.sha256(kept).hexdigest()


def texts_with_repeats(rng):
    def prose(size):
        return "".join(rng.choices("abcdefg éü\n", k=size))

    passages = [prose(rng.randint(300, 900)) for _ in range(6)]
    texts = [None, "", " " * 3000, "ab" * 900, "a" * 399, "a" * 400, prose(399), passages[0], passages[0], "x" + passages[1]]
    for _ in range(60):
        parts = [rng.choice([prose(rng.randint(0, 500)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 90):]])
                 for _ in range(rng.randint(1, 4))]
        text = "".join(parts)
        if text and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts.append(text)
    return texts


def test_removal_equals_plain_version(spark, tmp_path):
    texts = texts_with_repeats(random.Random(8))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.withColumn("ranges", F.lit(0)).withColumn("core", F.lit(0)).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row[0]: tuple(row)[1:] for row in jobs.remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(plain_removal(texts, 400)))


def test_odd_rows(spark):
    text = "no two parts of this are alike 0123456789" * 12
    docs = spark.createDataFrame([(None, text), (1, None), (1, "short")], "doc_id long, text string")
    rows = {(row["doc_id"], row["n_bytes"], len(row["removed"]), bytes(row["kept"]))
            for row in repeated_passages.remove_repeats(spark, docs).collect()}
    assert rows == {(None, len(text), 1, b""), (1, 0, 0, b""), (1, 5, 0, b"short")}
    assert repeated_passages.remove_repeats(spark, docs.limit(0)).count() == 0
