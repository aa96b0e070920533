"""Token alignment compared with plain versions, on rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import jobs, token_alignment
from linkpulse.llm.tokenizers import PieceTokenizer, RankTokenizer

ODD = [(1, None), (2, ""), (3, " "), (4, "a\tb\n\n c  d "), (5, "éa̱ 漢字 🙂"), (6, "▁x"), (7, "word " * 20000), (8, " " * 30000 + "x"),
       (9, "twice the same"), (9, "twice the same"), (None, "no id <s> <|endoftext|>")]


def groups_by_offset(a, b):
    """Groups from the sets of end offsets."""
    common = set(a) & set(b)
    return [i for i, end in enumerate(a) if end in common], [i for i, end in enumerate(b) if end in common]


def test_groups_close_where_both_tokens_end():
    rng = random.Random(5)
    for _ in range(2000):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab")
        if rng.random() < 0.3:
            b = a[:]
        closes = token_alignment.group_ends(np.array(a), np.array(b))
        assert tuple(np.flatnonzero(side).tolist() for side in closes) == groups_by_offset(a, b)


def test_pair_numbers_are_unique():
    a, b = [b"a", b"ba", b"cba", b"b"], [b"a", b"a", b"ba", b"xcba", b"b"]
    pairs = token_alignment.PairNumbers(a, b)
    ends_together = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x.endswith(y) or y.endswith(x)]
    numbers = pairs.of(*np.array(ends_together).T)
    assert len(set(numbers.tolist())) == len(ends_together) and numbers.max() < pairs.size
    assert pairs.second()[numbers].tolist() == [j for _, j in ends_together]


@pytest.fixture(scope="module")
def tokenizers():
    return RankTokenizer(jobs.tokenizer_file()), PieceTokenizer(jobs.tokenizer_file("piece_bpe_32k.model"))


def plain_alignment(tokenizers, rows):
    """Groups and link counts of all rows, from offsets and dictionaries."""
    aligned = []
    for doc, text in rows:
        data, text = f" {text or ''}".encode(), text or ""
        a, b = (ids.tolist() for ids in (tokenizers[0].encode(f" {text}"), tokenizers[1].encode(text)))
        parts = [[side.token_bytes[i] for i in ids] for side, ids in zip(tokenizers, (a, b))]
        if not text or any(b"".join(part) != data for part in parts):
            aligned.append((doc, [], [], []))
            continue
        cuts = groups_by_offset(*(np.cumsum([len(token) for token in part]).tolist() for part in parts))
        starts = [[0, *(i + 1 for i in cut[:-1])] for cut in cuts]
        aligned.append((doc, a, b, [(a[i:k + 1], b[j:m + 1]) for i, k, j, m in
                                    zip(starts[0], cuts[0], starts[1], cuts[1])]))
    counts = Counter((x[-1], y[-1]) for *_, groups in aligned for x, y in groups)
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    for doc, a, b, groups in aligned:
        links = [counts[x[-1], y[-1]] for x, y in groups]
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc, len(a), len(b), len(groups), len(links), sum(n == best[y[-1]] for n, (_, y) in zip(links, groups)),
               sum(links), said and hashlib.sha256(said.encode()).hexdigest())


def test_alignment_equals_plain_version(spark, tokenizers, tmp_path):
    rng = random.Random(3)
    rows = ODD + [(100 + i, " ".join(rng.choices(["the", "Überraschung", "naïve", "x1y22", "don't", "\n\n", "return;"], k=30)))
                  for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("clash"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, jobs.align_tokens(spark, str(tmp_path)).collect()), key=repr)
    assert found == sorted(plain_alignment(tokenizers, rows), key=repr)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.align_tokens(spark, str(tmp_path)).count() == 0


def test_long_white_space_does_not_change_tokens(tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 300_000, "a" + "\n" * 20_000 + "b", " \t" * 9000 + "\n\nb" + "\t" * 20_000 + " c",
                 "\x1c" * 20_000 + "a", "　" * 20_000 + " a", "a" * 200_000):
        assert tokenizers[0].encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
