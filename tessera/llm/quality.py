"""Quality rules for texts: a table of thresholds, compiled into one projection.

Every text is counted once: words, their characters, symbols, stop words,
words with a letter, lines, repeated lines and repeated phrases.  A rule
bounds the ratio of two counts.  The compiler turns a table of such rules
into one column of plain Spark expressions.  The given table suits languages
that put blanks between words and whose stop words are listed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for on with as was by be are this from it or an at not have",
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "de la le et les des en un du une que est pour qui dans par sur pas au plus avec",
    "el los las y del se por con una para es lo como más su al",
)

#: Marks of code, menus and broken markup.
SYMBOLS = "#*$%&|<>"

#: Marks around a word that do not belong to it.
PUNCTUATION = ".,;:!?\"'()[]"

#: Words of a phrase that should not come back in the same text.
PHRASE_WORDS = 3


class Rule(NamedTuple):
    """``count`` must be ``least`` to ``most`` times ``per``; a missing bound is no bound."""

    name: str
    count: str
    per: str
    least: float | None = None
    most: float | None = None


#: Texts that fail one of these hold no usable prose.
BASE_RULES = (
    Rule("length", "n_words", "1", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)

RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("letters", "n_letter_words", "n_words", least=0.8),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def with_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with all counts that rules may use; a null text counts as empty.

    Lists that later steps look into are columns of their own, so that each is
    made once.  Phrases are compared by 64-bit hashes and sorted, which brings
    equal ones together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda marks: F.length(F.translate(text, marks, ""))
    stop_words = sorted({word for words in STOP_WORDS for word in words.split()})
    phrase = lambda word, i: F.struct(F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, PHRASE_WORDS)]).alias("hash"), i.alias("at"))
    first_words = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - PHRASE_WORDS + 1, F.lit(0)))
    same = lambda x, i: (x["hash"] == F.get("_phrases", i - 1)["hash"]) | (x["hash"] == F.get("_phrases", i + 1)["hash"])
    again = F.filter("_phrases", lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    new_words = lambda at, i: F.least(F.lit(PHRASE_WORDS), F.coalesce(F.get("_again", i + 1) - at, F.lit(PHRASE_WORDS)))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": without(" \t\n\x0b\f\r"),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION))).isin(stop_words))),
        "n_letter_words": F.size(F.filter("_words", lambda w: w.rlike(r"\p{L}"))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(F.transform("_again", new_words), F.lit(0), lambda total, n: total + n),
    }
    return (
        docs.withColumns(
            {
                "_words": F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""),
                "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
            }
        )
        .withColumn("_phrases", F.sort_array(F.transform(first_words, phrase)))
        .withColumn("_again", F.sort_array(F.transform(again, lambda x: x["at"])))
        .withColumns({name: value.cast("long") for name, value in counts.items()})
        .drop("_words", "_lines", "_phrases", "_again")
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row of counts breaks, in the order of the table."""

    def broken(rule: Rule) -> Column:
        count, per = F.expr(rule.count), F.expr(rule.per)
        low = F.lit(False) if rule.least is None else count < rule.least * per
        high = F.lit(False) if rule.most is None else count > rule.most * per
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules))) if rules else F.array().cast("array<string>")


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts and verdict of every text, one row per row of ``docs``.

    Returns the id column, all counts, ``failed`` (names of the broken rules),
    ``base_failed`` (one of ``base_rules`` is among them) and ``kept`` (none
    is).  Null and empty texts have no words and fail the rule on length; ids
    may be null or repeat; other columns are left out.
    """
    counted = with_counts(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text").drop("_text")
    judged = counted.withColumns({"_base": failed_rules(base_rules), "_more": failed_rules(rules)})
    return judged.select(
        F.col("_id").alias(id_col),
        *[c for c in counted.columns if c != "_id"],
        F.concat("_base", "_more").alias("failed"),
        (F.size("_base") > 0).alias("base_failed"),
        (F.size("_base") + F.size("_more") == 0).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
