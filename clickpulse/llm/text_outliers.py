"""Quality rules on text statistics: fixed limits, then robust outliers per language and source.

What is usual differs between languages and sources, so each has its own centre and
covariance of the transformed statistics. They come from a minimum-covariance-determinant
estimate (Rousseeuw and Van Driessen, 1999): the mean and covariance of the three quarters of
documents that lie closest together, found by repeated concentration steps, so that junk does
not shift what counts as usual. Documents far away by Mahalanobis distance are rejected.

A source with few documents says little about what is usual in it, so its estimate is blended
with that of its language. The share of its own grows with its documents, without any jump.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a group that the estimate rests on, and the factor that makes the covariance of
# the closest 75 % of a four-dimensional normal sample that of the whole sample.
CORE_SHARE = 0.75
CORE_FACTOR = 1.486
CONCENTRATION_STEPS = 4
# The estimate of a source's language weighs as much as this many documents of the source.
LANGUAGE_WEIGHT = 100
# The 0.9999 quantile of the squared distance for four normal statistics.
MAX_DISTANCE = 23.5
# Standard deviations below these are taken as these: smaller deviations are never unusual.
SPREAD_FLOOR = {"word_length": 0.12, "symbols": 0.6, "repeats": 0.6, "lines": 0.6}
STATISTICS = list(SPREAD_FLOOR)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of the whole ``text`` and drop the text.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the
    words that lie in a three-word window found twice or more in the text, and
    ``n_dup_lines`` the lines with a word that equal an earlier line. A null text has zeros.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *others,
        words.alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
    )
    window_hash = lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place")
    )
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window_hash)
    counted = split.select(
        *others,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    # Equal windows are neighbours once sorted; their places then cover up to three words each.
    repeated = F.filter(
        "windows",
        lambda w, i: F.coalesce(w["hash"] == F.get("windows", i - 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get("windows", i + 1)["hash"], F.lit(False)),
    )
    places = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["place"]))).drop("windows")
    cover = lambda state, place: F.struct(
        place.alias("last"), (state["words"] + F.least(F.lit(3), place - state["last"])).alias("words")
    )
    covered = F.aggregate("places", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")), cover, lambda s: s["words"])
    return places.withColumn("n_repeat_words", covered.cast("bigint")).drop("places")


def _per_group(condition: Column) -> list[Column]:
    """Moments of the statistics over the rows that meet ``condition``."""
    value = lambda c: F.when(condition, c)
    means = [F.avg(value(F.col(a))).alias(f"mean_{a}") for a in STATISTICS]
    products = [
        F.avg(value(F.col(a) * F.col(b))).alias(f"product_{a}_{b}") for i, a in enumerate(STATISTICS) for b in STATISTICS[: i + 1]
    ]
    return [F.count_if(condition).alias("rows"), *means, *products]


def _blended_with_language(moments: DataFrame) -> DataFrame:
    """Move the moments of each source towards those of its language, the more the fewer its ``rows``.

    The blend is that of a mixture: where a source lies far from its language, the spread
    between the two counts as usual as well.
    """
    columns = [c for c in moments.columns if c.startswith(("mean_", "product_"))]
    pooled = moments.groupBy("group_lang").agg(
        *[(F.sum(F.col(c) * F.col("rows")) / F.sum("rows")).alias(f"language_{c}") for c in columns]
    )
    own = F.col("rows") / (F.col("rows") + LANGUAGE_WEIGHT)
    blended = [(own * F.col(c) + (1 - own) * F.col(f"language_{c}")).alias(c) for c in columns]
    return moments.join(pooled, "group_lang").select("group_lang", "group_source", *blended)


def _with_factor(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``factor_a_b`` of each group's covariance."""
    out = moments
    for i, a in enumerate(STATISTICS):
        for j, b in enumerate(STATISTICS[: i + 1]):
            covariance = (F.col(f"product_{a}_{b}") - F.col(f"mean_{a}") * F.col(f"mean_{b}")) * CORE_FACTOR
            if i == j:
                covariance = F.greatest(covariance, F.lit(0.0)) + SPREAD_FLOOR[a] ** 2
            known = [F.col(f"factor_{a}_{c}") * F.col(f"factor_{b}_{c}") for c in STATISTICS[:j]]
            rest = reduce(lambda x, y: x - y, known, covariance)
            factor = F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"factor_{b}_{b}")
            out = out.withColumn(f"factor_{a}_{b}", factor)
    return out.select("group_lang", "group_source", *[c for c in out.columns if c.startswith(("mean_", "factor_"))])


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each row to its group's estimate."""
    joined = rows.join(estimate, ["group_lang", "group_source"], "left")
    for i, a in enumerate(STATISTICS):
        known = [F.col(f"factor_{a}_{b}") * F.col(f"z_{b}") for b in STATISTICS[:i]]
        joined = joined.withColumn(
            f"z_{a}", reduce(lambda x, y: x - y, known, F.col(a) - F.col(f"mean_{a}")) / F.col(f"factor_{a}_{a}")
        )
    return joined.select(*rows.columns, reduce(lambda x, y: x + y, [F.col(f"z_{a}") * F.col(f"z_{a}") for a in STATISTICS]).alias("distance"))


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance``: how far a row's statistics lie from its group's robust centre.

    ``rows`` has ``group_lang``, ``group_source``, ``usable`` (rows the estimate may rest on)
    and the statistics. A group without usable rows has null distances.
    """
    group = ["group_lang", "group_source"]
    usable = rows.where("usable").select(*group, *STATISTICS)
    # Start from the rows near the medians, then let the closest rows define the next estimate.
    medians = usable.groupBy(*group).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in STATISTICS])
    unit = [F.lit(SPREAD_FLOOR[a] if a == b else 0.0).alias(f"factor_{a}_{b}") for i, a in enumerate(STATISTICS) for b in STATISTICS[: i + 1]]
    estimate = medians.select("*", *unit)
    for _ in range(CONCENTRATION_STEPS):
        placed = _distance(usable, saved(estimate))
        core = placed.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        near = placed.join(core, group)
        moments = near.groupBy(*group).agg(*_per_group(F.col("distance") <= F.col("limit")))
        estimate = _with_factor(_blended_with_language(saved(moments)))
    return _distance(rows, saved(estimate))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict per row: ``doc_id``, counts, ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` holds for texts of under 50 words or with over half of the words in
    repeated windows; such rows are never kept. Others are kept unless their distance is
    beyond what one in ten thousand normal documents reaches. Null languages and sources are
    groups like any other, and repeated rows count each. An empty table gives an empty one.
    """
    counts = saved(text_counts(docs.select("doc_id", "lang", "source", "text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    share = lambda c: F.log1p(100 * F.col(c) / F.greatest("n_words", F.lit(1)))
    measured = counts.select(
        "*",
        failed.alias("base_failed"),
        (~failed).alias("usable"),
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        share("n_symbols").alias("symbols"),
        share("n_repeat_words").alias("repeats"),
        share("n_dup_lines").alias("lines"),
        F.coalesce("lang", F.lit("")).alias("group_lang"),
        F.coalesce("source", F.lit("")).alias("group_source"),
    )
    judged = robust_distances(measured.drop("lang", "source"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance"
    )


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
