"""URL verdicts: rules first, then two character language models.

Every URL that a rule judges is an example of an accepted or a rejected URL.
Two smoothed variable-order Markov models learn how both kinds are spelled;
other URLs are judged by the mean difference of the log-likelihoods per
character, against a threshold calibrated on a fifth of the examples.  All of
it is DataFrame expressions.  The models cover 40 symbols and contexts of two,
so they have 64,000 entries however many URLs there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Symbols of the models: letters, 0 for any digit, URL marks, ~ for other characters, ^ before the start.
SYMBOLS = LOWER + "0/.-_?=&%#:+~^"
N = len(SYMBOLS)
START = N - 1


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where ``://`` is missing."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def symbol_codes(url: Column) -> Column:
    """The URL as codes of ``SYMBOLS``; null counts as empty."""
    plain = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    known = F.regexp_replace(plain, r"[^a-z0/.\-_?=&%#:+]", "~")
    chars = F.filter(F.split(known, ""), lambda c: c != "")
    return F.transform(chars, lambda c: F.instr(F.lit(SYMBOLS), c) - 1)


def fit_models(examples: DataFrame) -> DataFrame:
    """One row with ``weights``: log p(accepted) - log p(rejected) of every symbol after every pair.

    ``examples`` has ``codes`` and ``verdict``.  Each order falls back on the
    next lower one by the number of distinct symbols that followed the context.
    """
    trigrams = examples.select(
        (F.col("verdict") == "allow").cast("int").alias("side"),
        F.explode(
            F.transform(
                "codes",
                lambda c, i: (
                    F.when(i > 1, F.get("codes", i - 2)).otherwise(START) * (N * N)
                    + F.when(i > 0, F.get("codes", i - 1)).otherwise(START) * N
                    + c
                ),
            )
        ).alias("gram"),
    )
    counts = trigrams.groupBy("side", "gram").agg(F.count("*").alias("n"))
    every = examples.sparkSession.range(2 * N**3).select(
        (F.col("id") / N**3).cast("int").alias("side"), (F.col("id") % N**3).cast("int").alias("gram")
    )
    grid = every.join(counts, ["side", "gram"], "left").select(
        "side",
        "gram",
        F.coalesce("n", F.lit(0)).alias("n3"),
        F.floor(F.col("gram") / (N * N)).alias("a"),
        (F.floor(F.col("gram") / N) % N).alias("b"),
        (F.col("gram") % N).alias("c"),
    )
    over = lambda *keys: Window.partitionBy("side", *keys)
    grid = grid.withColumns(
        {
            "n2": F.sum("n3").over(over("b", "c")),
            "after_ab": F.sum("n3").over(over("a", "b")),
            "kinds_ab": F.sum((F.col("n3") > 0).cast("int")).over(over("a", "b")),
            "n1": F.sum("n3").over(over("c")),
            "after_b": F.sum("n3").over(over("b")),
            "total": F.sum("n3").over(over()),
        }
    ).withColumn("kinds_b", F.sum((F.col("n2") > 0).cast("int")).over(over("b")) / N)
    p1 = (F.col("n1") + 1) / (F.col("total") + N)
    p2 = F.when(F.col("after_b") > 0, (F.col("n2") + F.col("kinds_b") * p1) / (F.col("after_b") + F.col("kinds_b"))).otherwise(p1)
    p3 = F.when(F.col("after_ab") > 0, (F.col("n3") + F.col("kinds_ab") * p2) / (F.col("after_ab") + F.col("kinds_ab"))).otherwise(p2)
    ratio = grid.groupBy("gram").agg(F.sum(F.log(p3) * F.when(F.col("side") == 1, 1).otherwise(-1)).alias("w"))
    pairs = F.sort_array(F.collect_list(F.struct("gram", "w")))
    return ratio.agg(F.transform(pairs, lambda x: x["w"]).alias("weights"))


def constant(weights: Sequence[float]) -> Column:
    """The fitted weights as one array constant, which the optimizer folds."""
    return F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")


def likelihood_ratio(codes: Column, weights: Column) -> Column:
    """Mean log-likelihood difference per character; 0 for an empty URL."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(START * N + START).alias("context"))

    def step(state: Column, code: Column) -> Column:
        gram = state["context"] * N + code
        return F.struct((state["sum"] + F.get(weights, gram)).alias("sum"), (gram % (N * N)).alias("context"))

    return F.aggregate(codes, start, step, lambda state: state["sum"] / F.greatest(F.size(codes), F.lit(1)))


def best_threshold(scored: DataFrame) -> DataFrame:
    """One row with ``threshold``: where the two error rates on scored examples sum up least.

    Scores are rounded to thousandths and lie between -20 and 20, which bounds
    the table behind the running sums.  Without examples of both kinds it is 0.
    """
    level = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 3)
    accepted = F.col("verdict") == "allow"
    levels = scored.groupBy(level.alias("level")).agg(F.count_if(accepted).alias("good"), F.count_if(~accepted).alias("bad"))
    below, all_rows = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(all_rows)
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(all_rows)
    return levels.select("level", (caught - lost).alias("gain")).agg(
        F.coalesce(F.max_by("level", F.struct("gain", -F.abs("level"))).cast("double"), F.lit(0.0)).alias("threshold")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL, one row per row of ``pages``.

    ``rule`` is null where no rule fits; ``score`` is then what decided: allow
    from the threshold up.  A null URL has an empty host and path and scores 0.
    Ids may be null or repeat; other columns are left out.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col), F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"))
    judged = split.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    examples = judged.where("_found is not null").select(
        symbol_codes(F.col("_url")).alias("codes"),
        F.col("_found.verdict").alias("verdict"),
        (F.pmod(F.xxhash64("_url"), F.lit(5)) == 0).alias("held_out"),
    )
    weights = constant(fit_models(examples.where(~F.col("held_out"))).first().weights)
    scored = examples.where("held_out").select("verdict", likelihood_ratio(F.col("codes"), weights).alias("score"))
    threshold = best_threshold(scored).first().threshold
    score = likelihood_ratio(symbol_codes(F.col("_url")), weights)
    return judged.withColumn("score", F.when(F.col("_found").isNull(), score)).select(
        id_col,
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
