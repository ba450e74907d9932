"""Quality rules whose cutoffs are certified on labelled documents.

Every rule measures a share that is high in junk (symbols, repeated lines,
repeated passages, capitals, repeated words) and has a ladder of cutoffs from
lenient to strict.  A document's severity is the highest step that any rule
reaches.  For each language, labelled good documents show how many a step would
reject; the exact binomial tail tells whether the true share of good documents
lost could still exceed ``max_false_rejection``.  Steps are tested from lenient
to strict until the first that cannot be certified, which needs no correction
within a language; across languages the error level is divided (Bonferroni).
So with probability ``1 - error``, no language loses more than that share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.tables import split_by_filter, stored

MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
#: Cutoffs of each share, lenient to strict.
LADDERS = {
    "symbol_share": (0.30, 0.20, 0.10, 0.05, 0.03, 0.02),
    "duplicate_line_share": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40),
    "repeated_passage_share": (0.90, 0.70, 0.50, 0.40, 0.35, 0.30),
    "capital_share": (0.90, 0.70, 0.50, 0.40, 0.30, 0.20),
    "repeated_word_share": (0.95, 0.90, 0.80, 0.70, 0.65, 0.60),
}
STEPS = 6
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs at least twice in the array."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(by_hash: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(by_hash, other)["h"] == x["h"], F.lit(False))
        twice = F.filter(by_hash, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _with(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def runs(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _with(F.sort_array(placed), repeated)).otherwise(0)

    hashes = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, _with(hashes(words), runs)).otherwise(0)


def measured(documents: DataFrame, text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """``row`` (the input row), the measures, ``base_failed``, ``severity`` (0 to STEPS) and ``stratum``."""
    text = F.coalesce(F.col(f"row.{text_column}"), F.lit(""))
    split = (documents.select(F.struct("*").alias("row"))
             .select("row", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                     F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines")))
    # Filters stay above a generator; moved below, they would repeat the measures.
    counted = split.select("row", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct")))))
    per = lambda n, of: F.coalesce(F.try_divide(F.col(n), F.col(of)), F.lit(0.0))
    shares = {
        "symbol_share": per("n_symbols", "word_chars"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_passage_share": per("n_repeat_words", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "repeated_word_share": F.when(F.col("n_words") > 0, 1 - F.col("n_distinct") / F.col("n_words")).otherwise(0.0),
    }
    steps = [sum((F.when(shares[name] > cutoff, 1).otherwise(0) for cutoff in ladder), F.lit(0)) for name, ladder in LADDERS.items()]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("row", *MEASURES, failed.alias("base_failed"), F.greatest(*steps).alias("severity"),
                          F.coalesce(F.col(f"row.{stratum_column}").cast("string"), F.lit("")).alias("stratum"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly, by summing its terms; 1 where k exceeds the mean."""
    import math

    odds = math.log(p / (1 - p))
    first = F.struct((n * math.log(1 - p)).alias("log"), F.exp(n * math.log(1 - p)).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1), F.greatest(k, F.lit(1)).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(terms, first, add, lambda s: s["sum"]))


def certified_steps(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The strictest certified step of each stratum, as ``reject_from``; STEPS + 1 rejects nothing.

    ``good`` has ``stratum`` and ``severity`` of documents labelled good.
    """
    counts = stored(good.groupBy("stratum").agg(
        F.count("*").alias("n"), *(F.count(F.when(F.col("severity") >= s, 1)).alias(f"k{s}") for s in range(1, STEPS + 1))), "quality")
    level = error / max(1, counts.count())
    passed, certified = F.lit(True), F.lit(0)
    for step in range(STEPS, 0, -1):  # severity STEPS is reached by the fewest documents, so it is the most lenient rejection
        passed = passed & (binomial_tail(F.col(f"k{step}"), F.col("n"), max_false_rejection) <= level)
        certified = certified + F.when(passed, 1).otherwise(0)
    return counts.select("stratum", (STEPS + 1 - certified).alias("reject_from"))


def judge(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          stratum_column: str = "lang") -> DataFrame:
    """``row`` (the whole input row), its measures, ``base_failed`` and ``kept``.

    ``labels`` has the id column and ``quality`` (1 is good).  Null and empty
    texts have no words and fail.  A null stratum is one of its own; a stratum
    with too few good labels loses only what fails the base rule.  Documents
    whose labels disagree count as not good.  Repeated rows are judged each, and
    columns of any name survive inside ``row``.

    Labelled documents are measured first, for the cutoffs, then all documents
    in one pass that stores and shuffles no text.
    """
    good = labels.groupBy(F.col(id_column).alias("label_id")).agg(F.min("quality").alias("quality")).where("quality = 1")
    good = stored(good.select("label_id", F.xxhash64("label_id").alias("label_hash")), "quality")
    texts = documents.select(F.col(id_column).alias("label_id"), F.col(text_column).alias("text"), F.col(stratum_column).alias("stratum"))
    labelled = split_by_filter(texts.withColumn("own_hash", F.xxhash64("label_id")), "own_hash", good, "label_hash")[0]
    sample = stored(measured(labelled, "text", "stratum").select("row.label_id", "stratum", "severity", "base_failed"), "quality")
    steps = stored(certified_steps(sample.where("not base_failed").join(good, "label_id", "left_semi")), "quality")
    kept = ~F.col("base_failed") & (F.col("severity") < F.coalesce("reject_from", F.lit(STEPS + 1)))
    return (measured(documents, text_column, stratum_column).join(steps, "stratum", "left")
            .select("row", *MEASURES, "base_failed", kept.alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    verdicts = judge(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return verdicts.select("row.doc_id", *MEASURES, "base_failed", "kept")


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(documents, spark.read.parquet(f"{root}/labels.parquet")).where("kept").select("row.*")
