"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed is a mask over a window of words: words under a 1 are hashed,
words under a 0 may differ.  Several masks together find a passage in which
single words were replaced.  Every window of every document is looked up in
the hashed benchmark.  A hit is only an anchor: it says where the item would
lie in the document, and there both are compared word by word.  An overlap
counts once the equal words cover enough of the benchmark item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tables import text_of

# Chosen by enumeration: passages of 15 words or more keep a hit when two words
# (five in passages of 30) are replaced.
MASKS = ("110011101", "101110011", "100101111")
# Hashed benchmark windows that are broadcast at once (about 40 bytes each).
# A larger benchmark is looked up in several blocks of this size.
BLOCK_ROWS = 1_000_000


def _word_hashes(text_col: str) -> F.Column:
    """Hashes of the lower-case words (runs of letters and digits) of a text, in order."""
    words = F.array_remove(F.split(F.lower(text_of(text_col)), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed_windows(rows: DataFrame, masks) -> DataFrame:
    """Explode the ``words`` hashes of each row into (``start``, ``seed``) for every window and mask.

    Windows of the longer masks may reach past the last word.
    """
    span = min(map(len, masks))
    windows = rows.filter(F.size("words") >= span).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - F.lit(span))).alias("start"))
    seeds = [F.struct(F.xxhash64(F.lit(int("1" + mask, 2)), *[F.get("words", F.col("start") + F.lit(i))
                                                             for i, bit in enumerate(mask) if bit == "1"]).alias("seed"))
             for mask in masks]
    return windows.select("*", F.inline(F.array(*seeds)))


def _alignments(docs: DataFrame, items: DataFrame, seeds: DataFrame, masks, span: int) -> DataFrame:
    """Where seeds place an item in a document, with the item positions whose words are equal there.

    ``shift`` is the document position of the item's first word.  ``equal``
    holds all equal positions, ``anchored`` those from the first to the last hit.
    """
    shift = F.col("start") - F.col("item_start")
    # The words of the document that the item would cover; fewer at the document's ends.
    passage = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_words"))
    placed = (_seed_windows(docs, masks).join(F.broadcast(seeds), "seed")
              .groupBy("doc_id", "item_key", shift.alias("shift"), passage.alias("passage"))
              .agg(F.min("item_start").alias("low"), (F.max("item_start") + F.lit(span)).alias("high"))
              .join(F.broadcast(items), "item_key"))
    equal = F.filter(F.sequence(F.lit(0), F.col("item_words") - 1), lambda p: F.get("words", p) == F.get(
        "passage", p + F.least("shift", F.lit(0))))
    return placed.withColumn("equal", equal).select(
        "doc_id", "item_id", "item_words", "shift", "equal",
        F.filter("equal", lambda p: (p >= F.col("low")) & (p < F.col("high"))).alias("anchored"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", masks=MASKS, least_words: int = 8,
                       least_share: float = 0.5) -> DataFrame:
    """Every (document, benchmark item) whose matched words cover the item well enough.

    Returns ``doc_id``, ``item_id``, ``matched_words`` (word positions of the
    item that the document repeats), ``item_words``, ``first_word`` and
    ``last_word`` (where in the document the overlap lies).  A pair is
    reported when at least ``least_words`` (all words of a shorter item) and
    ``least_share`` of the item's words match.  Items shorter than a mask are reported where they stand word
    for word, so an item of one word is found in every document with that
    word.  Null and empty texts match nothing; repeated rows with one id are
    judged together.

    Inserted or missing words shift the rest of a passage.  All equal words
    count in the best alignment and in those up to an item's length from it;
    farther away only words between hits do, as chance would add up there.

    Documents are never shuffled: the benchmark's seeds are broadcast in
    blocks of bounded size, and only matches move on.
    """
    if len({len(m) for m in masks}) != 1:
        raise ValueError("masks must have one length")
    span = len(masks[0])
    items = benchmark.select(F.col(item_col).alias("item_id"), _word_hashes(item_text_col).alias("words"))
    items = (items.filter(F.size("words") > 0).distinct()
             .select("*", F.size("words").alias("item_words"), F.xxhash64("item_id", "words").alias("item_key")))
    total, short = items.agg(F.sum("item_words"), F.collect_set(F.when(F.col("item_words") < span, F.col("item_words")))
                             ).first()
    # A short item has one seed, all of its words.
    whole = {length: "1" * length for length in sorted(short)}
    seeds = reduce(DataFrame.unionAll, [
        _seed_windows(items.filter(F.col("item_words") >= span), masks),
        *[_seed_windows(items.filter(F.col("item_words") == length), [mask]) for length, mask in whole.items()]])
    seeds = seeds.select("seed", "item_key", "item_words", F.col("start").alias("item_start"))
    blocks = -(-(total or 0) * len(masks) // BLOCK_ROWS) or 1
    rows = docs.select(F.col(id_col).alias("doc_id"), _word_hashes(text_col).alias("words"))
    in_block = [F.pmod("item_key", F.lit(blocks)) == b for b in range(blocks)]
    alignments = reduce(DataFrame.unionAll, [
        _alignments(rows, items.filter(b), seeds.filter(b),
                    [*masks, *whole.values()], span) for b in in_block])
    found = (alignments.groupBy("doc_id", "item_id", "item_words")
             .agg(F.max(F.struct(F.size("equal"), "shift"))["shift"].alias("best"),
                  F.collect_list(F.struct("shift", "equal", "anchored")).alias("places")))
    counted = F.transform("places", lambda a: F.struct(a["shift"].alias("shift"), F.when(
        F.abs(a["shift"] - F.col("best")) <= F.col("item_words"), a["equal"]).otherwise(a["anchored"]).alias("at")))
    matched = F.size(F.array_distinct(F.flatten("counted.at")))
    return (found.withColumn("counted", F.filter(counted, lambda a: F.size(a["at"]) > 0))
            .withColumn("matched_words", matched)
            .filter((F.col("matched_words") >= F.least(F.lit(least_words), "item_words"))
                    & (F.col("matched_words") >= F.lit(least_share) * F.col("item_words")))
            .select("doc_id", "item_id", "matched_words", "item_words",
                    F.array_min(F.transform("counted", lambda a: a["shift"] + F.array_min(a["at"]))).alias("first_word"),
                    F.array_max(F.transform("counted", lambda a: a["shift"] + F.array_max(a["at"]))).alias("last_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they came.

    Rows with a null id are kept or dropped together.
    """
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias("_found"))
    found = found.distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["_found"]), "left_anti")
