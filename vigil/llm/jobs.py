"""The text operators with production settings, over the tables of one data folder.

Every job takes ``(spark, data_dir)`` and returns one row per document or page,
or per piece of a document, with ids and digests rather than whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, hidden_markov, html_text, language_id, packing, quality_classifier, quality_rules, sharding, simhash, token_counts, url_filter, vector_compression
from vigil.llm.url_filter import Rule
from vigil.session import job
from vigil.sources.tables import read_table

URL_RULES = [
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
]
# A host with any of these is an example of a URL to reject.
REJECTED_HOST_TERMS = ["adult", "bets", "casino", "pills", "spam"]
TOKEN_LIMIT = 1024
WORD_VOCABULARY_END = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def site_of(docs: DataFrame) -> tuple[Column, Column]:
    """Host and path of a document: its source, and within it the section of its language."""
    return docs["source"], F.concat_ws("/", docs["source"], docs["lang"])


def outside_fold(docs: DataFrame) -> Column:
    """True for the fifth of documents that language identification never learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


@job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch, by the rules of the crawl and by what their URLs look like."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES, REJECTED_HOST_TERMS).select("row.page_id", "host", "path", "rule", "verdict", "ratio")


@job
def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a short context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = token_counts.token_count_column(docs, tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


@job
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@job
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = outside_fold(docs)
    model = language_id.train(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_column("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


@job
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether it has enough text of its own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return quality_rules.judge_documents(docs, docs["source"], passage_words=quality_rules.PASSAGE_WORDS)


@job
def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes, and each document's place in its shard."""
    found = sharding.shard_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


@job
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), WORD_VOCABULARY_END)
    # Only the checksum of the ids travels to where the places are joined.
    digests = pieces.select("row", "start", "doc_id", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return digests.join(packing.place_pieces(pieces), ["row", "start"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


@job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of use for training, by its text and its site."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = quality_classifier.usable(read_table(spark, data_dir, "labels"))
    scored = quality_classifier.score_documents(docs, labels, *site_of(docs), keep=["doc_id"])
    return scored.select("row.doc_id", "evidence", "site_prior", "quality", "toxicity", "accepted")


@job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by a model learnt from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    docs = docs.withColumn("held_out", held_out)
    scored = hidden_markov.score_documents(docs, ~docs["held_out"], keep=["doc_id", "held_out"])
    return scored.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


@job
def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes for all vectors, and how far these are from the vectors, by row and by label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_compression.fit_codebooks(vectors)
    digest = F.lit(vector_compression.digest(books)).alias("codebooks_sha256")
    return vector_compression.compress(vectors, books).select("vec_id", "code", "error", "label_error", digest)
