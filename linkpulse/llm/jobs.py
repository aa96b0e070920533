"""Ready-to-run corpus jobs of ``(spark, data_dir)`` with production parameters.

They read ``documents``, ``pages``, ``benchmark`` and ``labels`` from a data
folder and return their whole result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import (decontaminate, exact_dedup, mixing, near_dedup, packing, page_text, personal_data,
                           repeated_passages, secrets, sharding, token_alignment, toxicity)
from linkpulse.llm.tables import read_corpus, stored
from linkpulse.llm.tokenizers import PieceTokenizer, RankTokenizer
from linkpulse.sources.tables import new_run_dir

# The largest source is a domain of its own, so that it cannot crowd out the others.
HUB_SOURCE = "src0"
MIXTURE_WEIGHTS = {"hub": 0.3, "web": 0.7, "web/en": 3.0, "hub/en": 3.0}
TOXIC_FROM = 0.7


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names; by default the byte-level rank file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return decontaminate.benchmark_overlaps(read_corpus(spark, data_dir, "documents"),
                                            read_corpus(spark, data_dir, "benchmark"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and linked credential parts in every document."""
    return secrets.find_secrets(read_corpus(spark, data_dir, "documents"))


def deduplicate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, by way of a new digest index."""
    name = f"text_digests_{uuid.uuid4().hex}"
    return exact_dedup.deduplicate(spark, read_corpus(spark, data_dir, "documents"), name,
                                   path=new_run_dir(spark, "digest-index"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_corpus(spark, data_dir, "pages"))


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file())


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 8 shards, and its shard among 9."""
    return sharding.assign_shards(read_corpus(spark, data_dir, "documents"), 8)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and disguised e-mail, IP, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))


def deduplicate_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicates(spark, read_corpus(spark, data_dir, "documents"))


def mixture(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents drawn for the default mixture of domains, languages and sources, with ``copies``."""
    domain = F.when(F.col("source") == HUB_SOURCE, "hub").otherwise("web")
    levels = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(spark, docs, levels, MIXTURE_WEIGHTS)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the default mixture uses each document; documents that it leaves out are not listed."""
    return (mixture(spark, read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "source", "lang", mixing.count_words().alias("words"), "copies"))


def held_out(id_col: str = "doc_id") -> F.Column:
    """The third of all documents whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a classifier that never sees the held-out third's labels or texts."""
    model = toxicity.train(docs.filter(~held_out()), labels.filter(~held_out()))
    return toxicity.score(docs, model)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scores = toxicity_scores(spark, read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_aligner() -> token_alignment.Aligner:
    """Aligner of the byte-level and the piece tokenizer."""
    return token_alignment.Aligner(RankTokenizer(tokenizer_file()), PieceTokenizer(tokenizer_file("piece_bpe_32k.model")))


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a hash of the groups."""
    aligned = token_alignment.align_documents(read_corpus(spark, data_dir, "documents"), token_aligner)
    hashed = stored(spark, aligned.select(
        "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links"), "token-links")
    counted = token_alignment.count_links(spark, hashed, token_aligner().pairs)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes or more that occur elsewhere, as sizes and a hash."""
    kept = repeated_passages.remove_repeats(spark, read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
