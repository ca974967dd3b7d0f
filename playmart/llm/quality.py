"""Quality rules whose cutoffs are chosen to limit wrongly rejected documents.

Every rule rejects documents whose measure is above a cutoff. The cutoffs come from labelled
documents: in each stratum (here: language) and for each rule, the lowest cutoff for which an
exact binomial bound shows that at most a small share of good documents is rejected. The allowed
error is divided by the number of strata and rules (Bonferroni), so all bounds hold together.
Where a stratum has too few good labels for any proof, the rule rejects nothing there.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import quoted
from playmart.session import new_scratch_dir

#: Largest share of good documents that the rules may reject in a stratum, all rules together.
FALSE_REJECTION = 0.05
#: Probability that any of the bounds fails.
RISK = 0.05
#: Cutoffs lie on a grid of so many steps between 0 and 1.
STEPS = 1000
REPEAT_WINDOW = 8
WORD = r"[^\x20\x09-\x0D]+"


def with_repeated_words(rows: DataFrame, words: str, name: str, window: int = REPEAT_WINDOW) -> DataFrame:
    """Adds the number of words inside runs of `window` words that occur at least twice in an array.

    Each step is a column of its own: an array named inside a lambda is computed once, not per element.
    """
    runs, ordered, places = f"{name}_runs", f"{name}_ordered", f"{name}_places"
    whole = F.col(words)
    rows = rows.withColumn(runs, F.when(F.size(whole) > window, F.transform(
        F.sequence(F.lit(1), F.size(whole) - window + 1), lambda i: F.xxhash64(F.slice(whole, i, window)))))
    rows = rows.withColumn(ordered, F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(
        F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = F.filter(F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(ordered)), lambda a, b: F.struct(
        (a["h"] == b["h"]).alias("same"), a["i"].alias("a"), b["i"].alias("b"))), lambda x: x["same"])
    rows = rows.withColumn(places, F.when(F.col(ordered).isNotNull(), equal))
    sorted_places = F.sort_array(F.array_distinct(F.concat(F.transform(places, lambda x: x["a"]), F.transform(places, lambda x: x["b"]))))
    covered = F.aggregate(sorted_places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i + window - a["end"])).alias("n"), (i + window).alias("end")),
                          lambda a: a["n"])
    return rows.withColumn(name, F.coalesce(covered, F.lit(0)).cast("bigint")).drop(runs, ordered, places)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules use; a null text counts as empty.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper (upper-case letters),
    n_letters and n_marks (words that end in `!` or stand alone as `|`) replace columns of these names.
    """
    body = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    size = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": size(r"[\x20\x09-\x0D]+"),
        "n_symbols": size(r"[^#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_upper": size(r"[^\p{Lu}]+"),
        "n_letters": size(r"[^\p{L}]+"),
        "n_marks": size(r"[^!|]+"),
    }
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() not in {*counts, "n_repeat_words"}]
    split = docs.select(*kept, words.alias("__words"))
    counted = split.select("*", *[v.cast("bigint").alias(k) for k, v in counts.items()])
    return with_repeated_words(counted, "__words", "n_repeat_words").drop("__words")


def rules() -> dict[str, Column]:
    """Measures between 0 and 1; a larger one is worse."""
    share = lambda a, b: F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)))
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_upper", "n_letters"),
            "marks": share("n_marks", "n_words"), "repeats": share("n_repeat_words", "n_words")}


def allowed_rejections(n: Column, share: float, risk: Column) -> Column:
    """Largest k for which P(Binomial(n, share) <= k) <= risk, or -1: with k wrong rejections
    among n good documents, the true share is below `share` but for that risk."""
    odds = F.lit(share / (1 - share))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("bigint").alias("k"))

    def step(a: Column, j: Column) -> Column:
        total = a["sum"] + F.exp(a["term"])
        return F.struct((a["term"] + F.log(odds * (n - j) / (j + 1.0))).alias("term"), total.alias("sum"),
                        F.when(total <= risk, j).otherwise(a["k"]).alias("k"))

    # The bound lies below the mean n * share, so no larger k is tried.
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.floor(n * share)), start, step, lambda a: a["k"])


def cutoffs(labelled: DataFrame, stratum: str, good: str, false_rejection: float = FALSE_REJECTION,
            risk: float = RISK) -> DataFrame:
    """One row per stratum with an array of (rule, cutoff); a measure above the cutoff rejects.

    `labelled` has the counts of `measure`, a stratum and a boolean `good`. Counts per grid step
    are summed before anything is ordered, so a stratum of any size is a few rows.
    """
    names = rules()
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.ceil(v * STEPS).alias("step")) for k, v in names.items()]))
    steps = (labelled.where(F.col(good)).select(F.col(stratum).alias("stratum"), values.alias("v"))
             .groupBy("stratum", "v.rule", "v.step").agg(F.count("*").alias("n")))
    by_rule = Window.partitionBy("stratum", "rule")
    worse = F.coalesce(F.sum("n").over(by_rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = steps.select("stratum", "rule", "step", worse.alias("worse"), F.sum("n").over(by_rule).alias("total"))
    strata = steps.select(F.countDistinct("stratum").alias("strata"))
    tests = F.greatest(F.first("strata"), F.lit(1)) * len(names)
    level = strata.agg((F.lit(risk) / tests).alias("level")).first()["level"]
    limits = counted.groupBy("stratum", "rule").agg(F.first("total").alias("total")).select(
        "stratum", "rule", allowed_rejections(F.col("total"), false_rejection / len(names), F.lit(level)).alias("most"))
    return (counted.join(limits, ["stratum", "rule"]).where("worse <= most")
            .groupBy("stratum", "rule").agg(F.min("step").alias("step"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs")))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          quality: str = "quality") -> DataFrame:
    """The key of every document with its counts, `base_failed` and `kept`.

    `base_failed`: fewer than 20 words, or more than 30% of words in repeated runs. A document is
    kept if that doesn't hold and no rule rejects it. Null strata form one stratum; labels with a
    null quality or without a document don't count; a document labelled twice counts as good only
    if every label says so. Without labels only the fixed rules apply.
    """
    spark = docs.sparkSession
    path = new_scratch_dir(spark, "quality")
    named = docs.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(stratum)).cast("string"), F.lit("")).alias("stratum"), F.col(quoted(text)).alias("body"))
    measure(named, "body").drop("body").write.parquet(path)
    counted = spark.read.parquet(path)
    good = labels.where(F.col(quoted(quality)).isNotNull()).groupBy(F.col(quoted(key)).alias("key")).agg(F.min(F.col(quoted(quality)) == 1).alias("good"))
    found = cutoffs(counted.join(good, "key"), "stratum", "good")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = F.lit(False)
    for name, value in rules().items():
        rejected = rejected | F.coalesce(F.ceil(value * STEPS) > F.col("cutoffs")[name], F.lit(False))
    return (counted.join(found, "stratum", "left").withColumn("base_failed", failed)
            .select(F.col("key").alias(key), *[c for c in counted.columns if c not in ("key", "stratum")], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")))
