"""Nothing is cut off: deep markup, distant parts, left-out sources and very long runs; all texts are made up."""

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import jobs, mixing, packing, page_text, secrets
from linkpulse.llm.tokenizers import RankTokenizer


def test_closing_tags_work_at_any_depth(spark):
    deep = "<div>" * 3000
    html = f"<body><aside>{deep}<p>Menu</p></aside><article><p>The story.</p></article></body>"
    pages = spark.createDataFrame([(1, "http://h.example/a", html)], "page_id long, url string, html string")
    assert [row["text"] for row in page_text.extract_main_text(pages).collect()] == ["The story."]


def test_parts_are_linked_over_the_whole_scope(spark):
    filling = "word " * 2000
    random = "q7Rt" * 8
    docs = spark.createDataFrame([(1, f"AKIA{'A1' * 10} {filling} {random}"), (2, f"AKIA{'A1' * 10}\n\n{filling} {random}")],
                                 "doc_id long, text string")
    assert {row["doc_id"]: row["n_linked"] for row in secrets.find_secrets(docs).collect()} == {1: 1, 2: 0}


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_weight_zero_leaves_a_branch_out(spark, threshold):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                   F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        drawn = mixing.mix_sources(spark, docs, {"source": F.col("source")}, {"a": 0.0, "b": 2.0}).groupBy("source").agg(
            F.sum("copies").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {row["source"]: row["n"] for row in drawn} == {"b": 200, "c": 100}


def test_very_long_runs_are_packed_whole(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {}
    for row in packing.pack_documents(docs, jobs.tokenizer_file()).collect():
        for doc, piece, start, end in zip(row["doc_ids"], row["pieces"], row["segment_ends"], row["segment_ends"][1:]):
            parts[doc, piece] = row["ids"][start:end]
    encoding = RankTokenizer(jobs.tokenizer_file()).encoding
    for doc, text in enumerate(texts):
        ids = [i for key in sorted(parts) if key[0] == doc for i in parts[key]]
        assert ids.pop() == packing.END_OF_TEXT and encoding.decode(ids) == text


def test_page_text_does_not_depend_on_the_number_of_tasks(spark):
    # Made-up pages without a declared article; every section has a notice of its own.
    pages = spark.createDataFrame([
        (i, f"http://h{i % 3}.example/s{i // 30}/{i:04d}",
         f"<div>Notice of {i // 30}</div><div>Story {i} about {i * 7919 % 1009} things</div><div>Footer {i % 3}</div>")
        for i in range(300)], "page_id long, url string, html string")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for number in (1, 7, 60):
            spark.conf.set("spark.sql.shuffle.partitions", number)
            found.append({row["page_id"]: row["text"] for row in page_text.extract_main_text(pages).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert found[0] == found[1] == found[2]
    assert page_text.extract_main_text(pages.limit(0)).isEmpty()
    assert found[0] == {i: f"Story {i} about {i * 7919 % 1009} things" for i in range(300)}


def test_forms_adverts_and_search_results():
    # Made-up pages: a frame that is a form, a real form, search results, an advert inside a sentence.
    def text(html):
        return page_text.main_text(page_text.page_lines(html), None)

    assert text("<form><nav>Menu</nav><h1>Title</h1><p>Story.</p><button>Go</button></form>") == "Title\n\nStory."
    assert text("<h1>Title</h1><p>Story.</p><form><p>Your mail</p></form>") == "Title\n\nStory."
    assert text("<div id='search-results'><p>Found.</p></div><div class='search'>Find</div>") == "Found."
    assert text("<p>One <span class='ad'>buy <span>now</span> here</span><span>two</span>.</p><p>Three</p>") == \
        "One two.\n\nThree"
    assert text("<p>One <span class='ad'>buy</p><p>Two</p>") == "One\n\nTwo"
