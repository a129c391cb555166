"""Quality rules on documents, and removal of lines that many documents of a host share.

Each line is normalised and hashed, and the different texts of the same host
that have it are counted. Lines above the limit are boilerplate and go; a document
that is left with too little goes as well. Exact copies of a document count
once, so a text is not boilerplate for having been copied whole.

Long lines can also be counted over all hosts: a passage that several texts have
stays only in the text with the smallest id, wherever the others stand.

Everything is built from DataFrame functions. Texts are read once; what follows
works on hashes and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# A line is common in more texts of its host than both of these allow.
MAX_TEXTS = 20
MAX_SHARE = 0.04
# Lines of so many words are passages.
PASSAGE_WORDS = 50
MIN_LEFT = 0.5


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def with_repeated_words(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with ``n_repeat_words``: how many of its ``words`` lie in a window of ``width`` words that occurs twice or more.

    Windows are compared by hash. A hash and its window's place share one number,
    so sorting numbers brings equal windows together; the place takes as many bits
    as the number of words needs. Windows that this leaves as repeated are sorted
    once more by their full hashes, as the shared numbers lack some bits of them.

    Each step is a column of its own, because what stands inside a lambda is
    computed again for every element.
    """
    shift = lambda how, value: F.call_function(how, value, F.col("place_bits"))
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(width)])
    key = lambda i: shift("shiftleft", window(i)).bitwiseOR(i.cast("long"))
    windows = F.when(F.size("words") > width, F.transform(F.sequence(F.lit(0), F.size("words") - width), key)).otherwise(F.array().cast("array<long>"))
    same = lambda a, i: F.coalesce(shift("shiftrightunsigned", a.bitwiseXOR(F.get("ordered", i))) == 0, F.lit(False))
    place = lambda k: k.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1).cast("int")
    full = F.sort_array(F.transform(F.transform("repeats", place), lambda p: F.struct(window(p).alias("hash"), p.alias("place"))))
    equal = lambda a, i: F.coalesce(a["hash"] == F.get("full", i)["hash"], F.lit(False))
    places = F.filter("full", lambda a, i: equal(a, i - 1) | equal(a, i + 1))["place"]
    covered = F.flatten(F.transform(places, lambda p: F.array(*[p + k for k in range(width)])))
    return (
        docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("place_bits", F.ceil(F.log2(F.size("words") + 1)).cast("int"))
        .withColumn("ordered", F.sort_array(windows))
        .withColumn("repeats", F.filter("ordered", lambda k, i: same(k, i - 1) | same(k, i + 1)))
        .withColumn("full", full)
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
        .drop("hashes", "place_bits", "ordered", "repeats", "full")
    )


def normalised_line(line: Column) -> Column:
    """A line in lower case, digits as 0, single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", " "))


def measured(docs: DataFrame, host: Column) -> DataFrame:
    """One light row per document: its measures, host, text hash and hashed lines with their words."""
    text = F.coalesce("text", F.lit(""))
    raw = docs.select("doc_id", host.alias("host"), text.alias("text"))
    split = with_repeated_words(raw.select("*", words_of(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), lambda l: F.translate(l, SPACES, "") != "").alias("lines")))
    characters = lambda drop: F.length(F.translate("text", drop, ""))
    return split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        characters(SPACES).cast("long").alias("word_chars"),
        (F.length("text") - characters(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("lines", lambda l: F.struct(F.xxhash64(normalised_line(l)).alias("line"), F.size(words_of(l)).alias("line_words"))).alias("lines"),
    )


def common_lines(lines: DataFrame, max_texts: int, max_share: float) -> DataFrame:
    """``host`` and ``line`` of the lines that too many different texts of the host have."""
    texts = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").count().where(F.col("count") > max_texts)
    hosts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    return stored(texts.join(hosts, "host").where(F.col("count") > max_share * F.col("host_texts")).select("host", "line"), "common_lines")


def repeated_passages(lines: DataFrame, passage_words: int) -> DataFrame:
    """``line`` and ``first_text`` of long lines in several texts: the hash of the text with the smallest id among them."""
    texts = lines.where(F.col("line_words") >= passage_words).groupBy("line")
    first = texts.agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    return stored(first.where("low != high").select("line", F.col("first.text_hash").alias("first_text")), "repeated_passages")


def lines_to_remove(lines: DataFrame, max_texts: int, max_share: float, passage_words: int | None) -> DataFrame:
    """The rows of ``lines`` that are common on their host, or passages that an earlier text has."""
    common = common_lines(lines, max_texts, max_share)
    gone = lines.join(common, ["host", "line"], "left_semi")
    if passage_words is None:
        return gone
    others = lines.where(F.col("line_words") >= passage_words).join(common, ["host", "line"], "left_anti")
    repeated = others.join(repeated_passages(lines, passage_words), "line").where("text_hash != first_text").drop("first_text")
    return gone.unionByName(repeated)


def judge_documents(
    docs: DataFrame, host: Column, max_texts: int = MAX_TEXTS, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE, passage_words: int | None = None
) -> DataFrame:
    """``doc_id``, the measures of :func:`measured`, ``left_words``, ``base_failed`` and ``kept`` for every row.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.
    A line goes when more than ``max_texts`` different texts of the host and more
    than ``max_share`` of them have it, and a document when under ``min_left`` of its
    words are left. With ``passage_words``, lines of at least so many words also go
    from all texts of any host but the first that has them. Null texts have no words;
    null hosts are one host.
    """
    rows = stored(measured(docs, host), "document_measures")
    lines = rows.select("row", "doc_id", F.xxhash64("host").alias("host"), "text_hash", F.explode("lines").alias("l")).select("row", "doc_id", "host", "text_hash", "l.*")
    removed = lines_to_remove(lines, max_texts, max_share, passage_words).groupBy("row").agg(F.sum("line_words").alias("removed"))
    judged = rows.drop("lines", "text_hash", "host").join(removed, "row", "left").withColumn("left_words", F.col("n_words") - F.coalesce("removed", F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("left_words") >= min_left * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", kept).drop("row", "removed")


def without_common_lines(docs: DataFrame, host: Column, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE, passage_words: int | None = None) -> DataFrame:
    """``docs`` as a struct ``row``, with ``clean_text``: the text without the lines that :func:`judge_documents` takes out."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(host).alias("host"), F.xxhash64("text").alias("text_hash"), F.col("text"))
    rows = stored(keyed.select("*", F.monotonically_increasing_id().alias("id")), "documents_by_line")
    lines = rows.select("id", F.col("row.doc_id").alias("doc_id"), "host", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    lines = lines.withColumn("line", F.xxhash64(normalised_line(F.col("text")))).withColumn("line_words", F.size(words_of(F.col("text"))))
    blank = F.translate("text", SPACES, "") == ""
    drop = lines_to_remove(lines.where(~blank), max_texts, max_share, passage_words).groupBy("id").agg(F.collect_set("place").alias("drop"))
    kept = F.filter(F.split("text", "\n"), lambda l, i: ~F.array_contains("drop", i))
    clean = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(drop, "id", "left").select("row", clean.alias("clean_text"))
