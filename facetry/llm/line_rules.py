"""Quality rules: text statistics and lines shared by many documents of a host.

Navigation bars, legal notices and banners repeat as whole lines over the
documents of one host.  Lines are normalised and hashed; a line that too many
different documents of a host hold is boilerplate and is removed, and a
document that loses most of its words this way is rejected.  Copies of one
document count as one document here, so that a text copied a thousand times
does not turn into boilerplate: documents of a host are copies if all their
lines are equal, in order.

Everything is built-in DataFrame functions.  Copies are merged first; then
lines are counted with partial aggregation before the shuffle, so a line that
every document holds costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import free_name, split_words, strip, written

SYMBOLS = "[#*$%&|<>]"

#: A line is boilerplate if more than this share of a host's distinct documents hold it ...
MAX_HOST_SHARE = 0.02
#: ... and at least this many.
MIN_DOCUMENTS = 10
#: A document is depleted if it loses more than this share of its words.
MAX_REMOVED_SHARE = 0.5


def line_hash(line: Column) -> Column:
    """Hash of a line that ignores case and outer white space."""
    return F.xxhash64(F.lower(strip(line)))


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: strip(line) != "")


#: The columns that ``text_statistics`` adds.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words_in_repeats(windows: str) -> Column:
    """How many words lie in windows of three words that occur twice or more.

    ``windows`` names a column with each window's ``hash`` and place ``at``,
    sorted, so that equal windows are neighbours.
    """
    equal = lambda w, other: F.coalesce(w["hash"] == F.get(windows, other)["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: equal(w, i + 1) | equal(w, i - 1))
    places = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"].cast("long"),
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by its statistics; all other columns stay.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside a run of three words that occurs at least
    twice).  A null text counts as empty: every statistic is 0.  A column that
    already has the name of a statistic is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c.lower() not in {text.lower(), *STATISTICS}]
    # The other columns wait in one struct, so that no step below can clash with their names.
    # Each step is a column of its own, as the next one reads it once per element.
    step = docs.select(
        F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"),
        text_lines(body).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        split_words(body).alias("words"),
    )
    step = step.select(
        "others",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        # Windows past the end hold a null and equal no other.
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("hashes"),
    )
    windows = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    step = step.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), windows).otherwise(none))
    step = step.withColumn("n_repeat_words", _words_in_repeats("windows"))
    return step.select(*[F.col("others")[c].alias(c) for c in others], *STATISTICS)


def base_failed(n_words: Column, n_repeat_words: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for a text that is too short or mostly repeats itself."""
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


def boilerplate_lines(lines: DataFrame, max_host_share: float = MAX_HOST_SHARE, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines held by too many different documents of a host.

    ``lines`` has one row per document: its ``host`` and ``lines``, the hashes
    of all its lines in order.  Returns ``host``, ``line`` and ``n_documents``.
    Copies count once, among the holders of a line and among the documents of
    the host.  A null host is a host of its own.
    """
    distinct = lines.select("host", "lines").distinct()
    counted = (
        distinct.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("n_documents"))
        .filter(F.col("n_documents") >= min_documents)
    )
    sizes = distinct.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("host_documents"))
    return (
        counted.join(sizes, F.col("host").eqNullSafe(F.col("of_host")))
        .filter(F.col("n_documents") > max_host_share * F.col("host_documents"))
        .select("host", "line", "n_documents")
    )


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", max_removed_share: float = MAX_REMOVED_SHARE, **limits: float) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns ``doc_id`` (the key), the columns of ``text_statistics``,
    ``base_failed``, ``kept``, ``n_removed_words`` (words in removed lines) and
    ``removed`` (hashes of the lines to remove; null if none).  Null texts are
    empty and therefore fail; repeated rows get the same verdict; an empty
    table gives no rows.  Other columns of ``docs`` are not returned.
    """
    held = F.transform(text_lines(F.coalesce("text", F.lit(""))), lambda x: F.struct(line_hash(x).alias("line"), F.size(split_words(x)).alias("n")))
    read = docs.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), held.alias("held"), "text")
    rows = written(text_statistics(read), "text-statistics")

    lines = rows.select("doc_id", "host", F.col("held.line").alias("lines"))
    common = boilerplate_lines(lines, **limits).select(F.col("host").alias("of_host"), F.col("line").alias("common"))
    removed = (
        lines.select("doc_id", "host", F.explode(F.array_distinct("lines")).alias("line"))
        .join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of_host")))
        .groupBy(F.col("doc_id").alias("of_key"))
        .agg(F.collect_set("line").alias("removed"))
    )
    n_removed = F.aggregate(
        F.filter("held", lambda x: F.array_contains("removed", x["line"])), F.lit(0).cast("long"), lambda n, x: n + x["n"]
    )
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    judged = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("of_key")), "left").withColumns(
        {"n_removed_words": F.when(F.col("removed").isNull(), 0).otherwise(n_removed), "base_failed": failed}
    )
    depleted = F.col("n_removed_words") > max_removed_share * F.col("n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"), "n_removed_words", "removed",
    )


def clean_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", **limits: float) -> DataFrame:
    """Remove boilerplate lines from the texts and drop rejected documents.

    Returns the columns of ``docs``; ``n_chars``, if there, follows the text.
    Rows that share a key are kept or dropped together: they stay if one of
    them is kept.
    """
    of, lines = free_name(docs, "verdict_of"), free_name(docs, "removed_lines")
    kept = (
        judge_documents(docs, key, host, **limits)
        .filter("kept")
        .groupBy(F.col("doc_id").alias(of))
        .agg(F.first("removed", ignorenulls=True).alias(lines))
    )
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), lambda x: (strip(x) == "") | ~F.array_contains(lines, line_hash(x))), "\n")
    )
    out = docs.join(kept, docs[key].eqNullSafe(kept[of])).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
