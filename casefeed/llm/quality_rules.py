"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Each document becomes a short vector of transformed statistics. Within every
language and source the centre and spread of normal documents are estimated by
the minimum covariance determinant: the three quarters of rows whose covariance
has the smallest determinant, found by concentration steps. Documents far from the
centre by Mahalanobis distance are rejected. Everything is SQL expressions and
aggregations; the only tables exchanged hold a row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.joins import measured, without_ids
from casefeed.session import settle

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of rows the covariance is concentrated on, and concentration steps made.
CORE, STEPS = 0.75, 2
#: Rows that a language and source need for an estimate of their own.
LEAST_ROWS = 200
#: Squared distance from which a document is an outlier; for normal data about one in 10 ** 12.
CUTOFF = 65.0
#: Median of the chi-square distribution with one degree of freedom per statistic.
_CHI_MEDIAN = 4.351
#: Spread below which differences in a transformed statistic do not count.
_RESOLUTION = 0.15

_SPACE = r"\\x20\\x09-\\x0D"
#: Words in three-word windows that occur twice or more. Each window's hash carries its
#: position in the low bits, so one sort brings equal windows together; equal hashes are
#: confirmed on the words themselves.
_REPEATED_WORDS = """
transform(array(words), w -> transform(
  array(shiftleft(1L, cast(ceil(log2(size(w) + 1)) as int)) - 1), low -> transform(
    array(sort_array(transform(slice(w, 1, greatest(size(w) - 2, 0)),
      (x, i) -> (xxhash64(x, w[i + 1], w[i + 2]) & ~low) | i))), s -> aggregate(
        array_sort(transform(filter(s, (x, i) ->
          (i > 0 AND (x & ~low) = (s[greatest(i - 1, 0)] & ~low)
            AND w[cast(x & low as int)] = w[cast(s[greatest(i - 1, 0)] & low as int)])
          OR (i < size(s) - 1 AND (x & ~low) = (s[least(i + 1, size(s) - 1)] & ~low)
            AND w[cast(x & low as int)] = w[cast(s[least(i + 1, size(s) - 1)] & low as int)])), x -> x & low)),
        named_struct('last', -3L, 'n', 0L),
        (a, p) -> named_struct('last', p, 'n', a.n + least(3L, p - a.last)),
        a -> a.n))[0])[0])[0]
"""


def _count(characters: str) -> Column:
    """Characters of the text inside a regular expression's class."""
    return F.char_length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use; a null text is empty."""
    text = docs.select(
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    lines = F.expr(f"filter(split(text, '\\n'), l -> l rlike '[^{_SPACE}]')")
    words = text.withColumns(
        {
            "words": F.expr(f"array_remove(split(text, '[{_SPACE}]+'), '')"),
            "lines": lines,
        }
    )
    return words.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.expr(f"char_length(regexp_replace(text, '[{_SPACE}]+', ''))").cast("long").alias("word_chars"),
        _count("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).alias("n_repeat_words"),
        _count("A-Z!").alias("n_loud"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _vector() -> dict[str, Column]:
    """Transformed statistics, each on a scale where normal documents differ by a few tenths."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "x0": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words) * 2,
        "x1": F.log1p(F.col("n_symbols") / words * 20),
        # How often a line stands on average; unlike the share of duplicates it has no upper bound.
        "x2": F.log(F.greatest(F.col("n_lines"), F.lit(1)) / F.greatest(F.col("n_lines") - F.col("n_dup_lines"), F.lit(1))),
        # Against the other words: at the base rules' limit this alone is far enough out to reject.
        "x3": F.col("n_repeat_words") / F.greatest(F.col("n_words") - F.col("n_repeat_words"), F.lit(1)) * 1.5,
        "x4": F.log1p(F.col("n_loud") / words * 5),
    }


_X = [f"x{i}" for i in range(5)]


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre and covariance of each group, the latter as a triangular factor: l_ij below the diagonal, d_i on it."""
    pairs = [(i, j) for i in range(len(_X)) for j in range(i + 1)]
    sums = rows.groupBy(*keys).agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(_X)),
        *(F.covar_pop(_X[i], _X[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    for i in range(len(_X)):
        for j in range(i + 1):
            rest = reduce(Column.__add__, (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                rest = reduce(Column.__add__, (F.pow(f"l{i}{k}", F.lit(2)) * F.col(f"d{k}") for k in range(j)), F.lit(0.0))
                sums = sums.withColumn(f"d{i}", F.greatest(F.col(f"c{i}{i}") - rest, F.lit(0.0)) + _RESOLUTION**2)
            else:
                sums = sums.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - rest) / F.col(f"d{j}"))
    return sums.drop(*(f"c{i}{j}" for i, j in pairs))


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``far``, the squared Mahalanobis distance from the estimate joined to each row."""
    for i, x in enumerate(_X):
        rest = reduce(Column.__add__, (F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", F.col(x) - F.col(f"m{i}") - rest)
    return rows.withColumn("far", reduce(Column.__add__, (F.pow(f"z{i}", F.lit(2)) / F.col(f"d{i}") for i in range(len(_X)))))


def _groups(rows: DataFrame) -> DataFrame:
    """Each language and source with the group it is judged in and all groups whose estimate its rows enter.

    It is judged by its own estimate, its language's or that of all rows, the first with
    enough rows. The estimate of a language or of all rows is made from every row of it.
    """
    sizes = rows.groupBy("lang", "source").count()
    by_lang = sizes.groupBy("lang").agg(F.sum("count").alias("n_lang"), F.min("count").alias("least"))
    everything = by_lang.agg((F.min("n_lang") < LEAST_ROWS).alias("all_needed"))
    sizes = (
        sizes.join(by_lang, sizes["lang"].eqNullSafe(by_lang["lang"]))
        .select(sizes["*"], "n_lang", "least")
        .crossJoin(F.broadcast(everything))
    )
    pair, lang = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (["lang", "source"], ["lang"]))
    own, shared = F.col("count") >= LEAST_ROWS, F.col("n_lang") >= LEAST_ROWS
    enters = F.array(F.when(own, pair), F.when(shared & (F.col("least") < LEAST_ROWS), lang), F.when(F.col("all_needed"), F.lit("")))
    return sizes.select(
        "lang", "source", F.coalesce(F.when(own, pair), F.when(shared, lang), F.lit("")).alias("stratum"), F.array_compact(enters).alias("strata")
    )


def judge(docs: DataFrame) -> DataFrame:
    """Statistics of every document with base_failed, distance and kept.

    ``base_failed`` rows have too few words or too many repeated ones and take no part
    in the estimates. Rows with null language or source form groups of their own;
    groups too small for an estimate are judged by that of their whole language, then of
    all rows. Null and empty texts fail the base rules.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    rated = settle(text_statistics(docs).withColumn("base_failed", failed)).withColumns(_vector())
    normal = rated.where(~F.col("base_failed"))
    # Lists with a row per group are sent to the documents if they are short, so that a large group stays spread.
    groups = measured(_groups(normal))

    def grouped(rows: DataFrame, stratum: Column) -> DataFrame:
        same = rows["lang"].eqNullSafe(groups["lang"]) & rows["source"].eqNullSafe(groups["source"])
        return rows.join(groups, same, "left").select(rows["*"], stratum.alias("stratum"))

    normal = grouped(normal, F.explode("strata"))
    # Two starting subsets: the rows nearest to the medians, and all rows.
    quartiles = measured(
        normal.groupBy("stratum").agg(
            *(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i, x in enumerate(_X))
        )
    )
    off = reduce(
        Column.__add__,
        (F.pow((F.col(x) - F.col(f"q{i}")[1]) / (F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + _RESOLUTION), F.lit(2)) for i, x in enumerate(_X)),
    )
    near = F.when(off <= len(_X), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    starts = normal.join(quartiles, "stratum").select("stratum", *_X, F.explode(near).alias("start"))
    estimate = measured(_estimate(starts, ["stratum", "start"]))
    for _ in range(STEPS):
        placed = _distance(normal.select("stratum", *_X).join(estimate, "stratum"))
        limits = measured(placed.groupBy("stratum", "start").agg(F.percentile_approx("far", F.lit(CORE), F.lit(1000)).alias("limit")))
        core = placed.join(limits, ["stratum", "start"]).where("far <= limit")
        estimate = measured(_estimate(core.select("stratum", "start", *_X), ["stratum", "start"]))
    determinant = reduce(Column.__mul__, (F.col(f"d{i}") for i in range(len(_X))))
    best = measured(estimate.groupBy("stratum").agg(F.min_by(F.struct(*estimate.columns[1:]), determinant).alias("e")).select("stratum", "e.*"))
    scale = _distance(normal.select("stratum", *_X).join(best, "stratum")).groupBy("stratum").agg(
        F.greatest(F.percentile_approx("far", F.lit(0.5), F.lit(1000)) / _CHI_MEDIAN, F.lit(1.0)).alias("scale")
    )
    best = measured(best.join(scale, "stratum"))
    judged = _distance(grouped(rated, F.col("stratum")).join(best, "stratum", "left"))
    distance = F.when(~F.col("base_failed"), F.col("far") / F.col("scale"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept"),
        distance.alias("distance"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay. Rows sharing an id stand or fall together."""
    return without_ids(docs, judge(docs).where(~F.col("kept")).select("doc_id"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' statistics and verdict for every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
