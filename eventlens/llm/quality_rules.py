"""Reject low-quality documents by rules whose cutoffs limit the share of good documents lost.

Each rule compares one rate of a text with a cutoff. The cutoffs are chosen on labelled documents, for
each language apart. A cutoff is accepted if an exact binomial test shows that it rejects at most its
share of ``MAX_LOSS`` of the good documents. Cutoffs are tested from the mildest to the strictest and the first
failure ends the search, so only the number of rules and languages needs a correction. With
probability ``1 - ERROR``, all languages keep at least ``1 - MAX_LOSS`` of their good documents. A language with
too few labels gets no cutoff and loses nothing.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.sources.tables import read_table

MAX_LOSS = 0.05
ERROR = 0.05
MIN_WORDS = 50

#: Rates that the rules limit, each between 0 and 1.
RATES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
CUTOFFS = [round(0.95 - 0.05 * k, 2) for k in range(19)]

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts in ``MEASURES`` to a table without columns of these names.

    Words lie between blanks, tabs and line ends. A word is repeated if it stands in a run of three words that
    occurs more than once in the text. Each run is held as one number: its hash above, its place below.
    Sorting these numbers brings equal runs together.
    """
    text = F.coalesce(text, F.lit(""))
    docs = docs.withColumns({"_text": text, "_blank": F.translate(text, "\t\n\x0b\f\r", "     ")}).withColumns({
        "_words": F.expr("filter(split(_blank, ' '), x -> x <> '')"),
        "_lines": F.expr(r"filter(split(_text, '\n'), x -> trim(both ' \t\u000B\f\r' from x) <> '')"),
        "word_chars": F.length(F.replace("_blank", F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count("_text", F.lit("[A-Z]")).cast("long"),
    }).drop("_text", "_blank").withColumns({
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words").cast("long"))),
    }).drop("_lines").withColumn("_runs", F.expr("""
        case when n_words > 3 then sort_array(transform(slice(_words, 1, size(_words) - 2),
            (w, i) -> shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) | i)) end""")).drop("_words")
    docs = docs.withColumn("_places", F.expr("""
        sort_array(transform(
            filter(_runs, (x, i) -> (i > 0 and shiftright(_runs[greatest(i - 1, 0)] ^ x, _bits) = 0)
                or (i < n_words - 3 and shiftright(_runs[least(i + 1, n_words - 3)] ^ x, _bits) = 0)),
            x -> x & (shiftleft(1L, _bits) - 1)))""")).drop("_runs", "_bits")
    return docs.withColumn("n_repeat_words", F.expr("""
        coalesce(aggregate(_places, named_struct('n', 0L, 'end', 0L),
            (s, x) -> named_struct('n', s.n + 3 - greatest(0L, s.end - x), 'end', x + 3), s -> s.n), 0L)""")).drop("_places")


def _chance_of_at_most(k: str, n: str, share: float) -> str:
    """SQL for the binomial chance of k or fewer rejections among n, each of probability ``share``, by its logarithms."""
    return f"""exp(aggregate(sequence(1L, {k}), named_struct('term', {n} * ln(1 - {share}D), 'total', {n} * ln(1 - {share}D)),
        (s, i) -> named_struct(
            'term', s.term + ln(({n} - i + 1) / i * {share / (1 - share)}D),
            'total', greatest(s.total, s.term + ln(({n} - i + 1) / i * {share / (1 - share)}D))
                + ln(1 + exp(-abs(s.total - s.term - ln(({n} - i + 1) / i * {share / (1 - share)}D))))),
        s -> s.total))"""


def choose_cutoffs(good: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """Cutoffs from measured good documents with a ``stratum``: one row for each stratum and rule with an accepted cutoff."""
    share = max_loss / len(RATES)
    rates = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(rate).alias("rate")) for name, rate in RATES.items()])
    counted = (
        good.select("stratum", F.explode(rates).alias("r"))
        .select("stratum", "r.rule", F.size(F.filter(F.lit(CUTOFFS), lambda c: F.col("r.rate") <= c)).alias("step"))
        .groupBy("stratum", "rule", "step").count())
    # a document with rate over the cutoff of step k has passed at most k cutoffs
    tested = (
        counted.groupBy("stratum", "rule").agg(F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("step", "count"))).alias("at"))
        .withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
        .select("*", F.posexplode(F.lit(CUTOFFS)).alias("step", "cutoff"))
        .withColumn("lost", F.expr("aggregate(map_values(map_filter(at, (s, c) -> s <= step)), 0L, (a, c) -> a + c)")))
    small = F.expr(f"case when lost = 0 then pow(1 - {share}D, n) when lost < n * {share}D then {_chance_of_at_most('lost', 'n', share)} else 1 end")
    return (
        tested.withColumn("passed", (small <= F.lit(error) / F.col("tests")).cast("int"))
        .withColumn("passed", F.min("passed").over(Window.partitionBy("stratum", "rule").orderBy("step")))
        .where("passed = 1").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang",
          max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """Judge each document by the base rules and by cutoffs learnt from ``labels(doc_id, quality)``, where 1 is good.

    Returns one row for each row of ``docs``: the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 50 words, or more than half of them repeated), kept, and
    ``failed_rules`` with the names of the cutoffs exceeded.

    Null and empty texts have no words and fail. Null strata form one stratum. Labels that are null, or name no
    document, are not used; without usable labels only the base rules apply.
    """
    measured = stage(measure(docs.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), F.col(text_column).alias("_source")),
        F.col("_source")).drop("_source"))
    good = measured.join(labels.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_semi")
    cutoffs = choose_cutoffs(good, max_loss, error).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    exceeded = F.array_compact(F.array(*[
        F.when(F.expr(rate) > F.col("cutoffs")[name], F.lit(name)) for name, rate in RATES.items()]))
    base_failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")
    return measured.join(cutoffs, "stratum", "left").select(
        F.col("_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(exceeded) == 0)).alias("kept"), exceeded.alias("failed_rules"))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns. Rows with a null id stay."""
    rejected = judge(docs, labels, id_column, text_column, stratum_column).where("not kept").select(id_column)
    return docs.join(rejected, id_column, "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they rest on."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
