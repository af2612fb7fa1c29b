"""Quality rules for documents, with the lines that a host repeats across its documents removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parity.sources.storage import scratch

BLANKS = r"[\\x20\\x09-\\x0D]+"

# Positions of words in three-word windows found twice or more: equal neighbours among the
# sorted windows. A one-element array binds each value once; without it, it would be
# computed again for every element.
REPEATED = """if(size(w) < 4 or size(array_distinct(h)) = size(h), 0, element_at(transform(
    array(sort_array(transform(h, (x, i) -> struct(x as x, i as i)))),
    z -> size(array_distinct(flatten(transform(
        filter(z, (v, j) -> (j > 0 and z[greatest(j - 1, 0)].x = v.x) or (j < size(z) - 1 and z[least(j + 1, size(z) - 1)].x = v.x)),
        v -> array(v.i, v.i + 1, v.i + 2)))))), 1))"""
WINDOWS = "if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))"

# A line as it is compared with others: case and blanks do not count. Single spaces stay as they are.
PLAIN = r"trim(regexp_replace(lower(x), '\\x20[\\x20\\x09-\\x0D]+|[\\x09-\\x0D][\\x20\\x09-\\x0D]*', ' '))"
FAILED = "{0}n_words < 50 or 100 * {0}n_repeat_words > 50 * {0}n_words"


def _words(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("w", F.expr(f"array_remove(split({text}, '{BLANKS}'), '')")).withColumn("h", F.expr(WINDOWS))


def judge_documents(docs: DataFrame, most_documents: int = 20, least_left: float = 0.2,
                    doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row for each document: word and repetition counts, ``base_failed`` and ``kept``.

    A line counts as boilerplate when more than ``most_documents`` documents of its host
    hold it, however large the host is; copies of one text are documents too. These lines
    are removed, and what is left must pass the rules for words and repetitions as the
    whole text must. A document is also rejected when less than ``least_left`` of its
    characters are left. Null text has no words; rows without a host share one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(host, F.lit("\0")).alias("host"))
    named = docs.withColumns({"key": F.xxhash64("doc_id", "host", "text"), "lines": F.expr("filter(split(text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')")})
    # Lines are hashed once and kept as a table, read to count and to find them; each text moves once, to the boilerplate found in it.
    lines = (named.selectExpr("key", f"transform(array_distinct(transform(lines, x -> {PLAIN})), x -> struct(xxhash64(host, x) as line, length(x) as size)) as l")
             .selectExpr("key", "aggregate(l, 0L, (a, x) -> a + x.size) as total", "inline(l)"))
    path = scratch(docs.sparkSession, "lines")
    lines.write.parquet(path)
    lines = docs.sparkSession.read.schema(lines.schema).parquet(path)
    common = lines.groupBy("line").count().where(f"count > {most_documents}").select("line")
    found = (lines.join(common, "line").groupBy("key").agg(F.first("total").alias("total"), F.collect_set(F.struct("line", "size")).alias("l"))
             .selectExpr("key", "l.line as common", "(total - aggregate(l, 0L, (a, x) -> a + x.size)) / total as left_share"))
    measured = (_words(named, "text")
                .selectExpr("doc_id", "host", "key", "text", "cast(size(w) as long) n_words", "cast(length(array_join(w, '')) as long) word_chars",
                            "cast(regexp_count(text, '[#*$%&|<>]') as long) n_symbols", "cast(size(lines) - size(array_distinct(lines)) as long) n_dup_lines",
                            f"cast({REPEATED} as long) n_repeat_words")
                .withColumn("base_failed", F.expr(FAILED.format(""))).withColumn("text", F.expr("if(base_failed, null, text)")))
    rest = f"if(common is null, '', array_join(filter(split(text, '\\n'), x -> not array_contains(common, xxhash64(host, {PLAIN}))), '\n'))"
    judged = _words(measured.join(found, "key", "left").withColumn("rest", F.expr(rest)), "rest").withColumns(
        {"rest_n_words": F.expr("size(w)"), "rest_n_repeat_words": F.expr(REPEATED)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr(f"not base_failed and (common is null or left_share >= {least_left}D and not ({FAILED.format('rest_')}))").alias("kept"), F.coalesce("left_share", F.lit(1.0)).alias("left_share"))
