"""Credentials in texts, told apart from copied examples by who else has them.

Three patterns find assignments, access keys and long hexadecimal strings.
Further random-looking strings become candidates.  Over the whole corpus each
candidate is counted by the owners and repositories that hold it: strings that
many owners share are examples from manuals and templates, strings of few
owners look like live credentials.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, read_table

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "owned")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Random-looking: 24 or more characters, among them a digit, a capital and a small letter; base64 may end in =.
RANDOM = (
    r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])(?=[a-z0-9+_-]*+[A-Z])(?=[A-Z0-9+_-]*+[a-z])"
    r"[A-Za-z0-9+_-]{24,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)

#: The same with slashes inside, as base64 has them; not behind // or a dot nor before one, where URLs and files are named.
SLASHED = (
    r"(?<![A-Za-z0-9+/_.~-])(?!//)(?=[A-Za-z0-9+_-]*+/)(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
    r"[A-Za-z0-9+/_-]{24,}+(?![.][A-Za-z0-9])(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)

#: Where the kind of character changes as it seldom does in the words of a path.
CHANGE = r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])"

#: Characters for each such change, at most, in a random string: they average 2.4, in paths of words 6 and more.
CHANGE_EVERY = 5

MIN_ASSIGNED = 8

#: From this many distinct owners on, a string is a copied example.
EXAMPLE_OWNERS = 5

#: Characters of the blocks that a text is cut into for masking.
BLOCK = 4096

_SPAN = "struct<start:int,kind:int,stop:int,value:bigint>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every element the combination of all elements up to it.

    Each step combines elements twice as far apart as the step before, so that
    n elements take n log n operations; appending to a list takes n squared.
    """
    doublings = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    far = F.transform(F.sequence(F.lit(0), doublings), lambda k: F.pow(F.lit(2), k).cast("int"))

    def step(state: Column, d: Column) -> Column:
        return F.transform(state, lambda x, i: F.when(i >= d, combine(F.get(state, i - d), x)).otherwise(x))

    return F.aggregate(far, values, step)


def spans(
    text: Column, pattern: str, kind: int, value_group: int = 0, wanted: Callable[[Column], Column] = lambda value: F.lit(True)
) -> Column:
    """Leftmost non-overlapping matches with a wanted value as structs (start, kind, stop, hash of the value).

    Starts count characters.  They follow from the lengths of the matches and
    of the stretches between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(matches, F.length).alias("lengths"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("values"),
    )

    def placed(found: Column) -> Column:
        stops = running(F.zip_with(F.slice(found["gaps"], 1, F.size(found["lengths"])), found["lengths"], lambda g, n: g + n), lambda x, y: x + y)
        each = F.arrays_zip(stops.alias("stop"), found["lengths"].alias("length"), found["values"].alias("value"))
        return F.transform(
            F.filter(each, lambda m: wanted(m["value"])),
            lambda m: F.struct((m["stop"] - m["length"]).alias("start"), F.lit(kind).alias("kind"), m["stop"].alias("stop"), F.xxhash64(m["value"]).alias("value")),
        )

    return F.when(text.rlike(pattern), let(pieces, placed)).otherwise(F.array()).cast(f"array<{_SPAN}>")


def apart(found: Column, others: Column) -> Column:
    """The spans, by start, that share no character with any of the others.

    In the order of starts, a span touches one of the others if one before it
    reaches beyond its start, or the next one begins before its stop.
    """
    marked = lambda own: lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["stop"].alias("stop"), s.alias("span"))
    none, last = F.lit(0), F.lit(2**31 - 1)

    def bounds(order: Column) -> Column:
        reach = running(F.transform(order, lambda s: F.when(s["own"], none).otherwise(s["stop"])), F.greatest)
        following = F.reverse(running(F.reverse(F.transform(order, lambda s: F.when(s["own"], last).otherwise(s["start"]))), F.least))
        each = F.arrays_zip(order.alias("at"), reach.alias("reach"), following.alias("next"))
        free = F.filter(each, lambda x: x["at"]["own"] & (x["reach"] <= x["at"]["start"]) & (x["next"] >= x["at"]["stop"]))
        return F.transform(free, lambda x: x["at"]["span"])

    together = F.array_sort(F.concat(F.transform(found, marked(True)), F.transform(others, marked(False))))
    return F.when((F.size(found) == 0) | (F.size(others) == 0), F.array_sort(found)).otherwise(let(together, bounds))


def no_path(value: Column) -> Column:
    """Whether a string with slashes is too irregular for a path made of words."""
    return F.regexp_count(value, F.lit(CHANGE)) * CHANGE_EVERY >= F.length(value)


def scan(text: Column) -> Column:
    """All base spans and further candidates of a text, by start and then kind.

    Where a string with slashes looks like a path, its parts are candidates.
    """
    base = F.concat(spans(text, ASSIGN, 0, 2, lambda value: F.length(value) >= MIN_ASSIGNED), spans(text, ACCESS, 1), spans(text, HEX, 2))
    random = F.struct(spans(text, SLASHED, 3, wanted=no_path).alias("whole"), spans(text, RANDOM, 3).alias("parts"))
    return F.array_sort(F.concat(base, let(random, lambda x: F.concat(x["whole"], apart(x["parts"], x["whole"])))))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Spans of credentials in every text, one row per row of ``docs``.

    Returns the id column, ``text_hash``, ``base`` (spans of the three
    patterns), ``added`` (random-looking strings of few owners that overlap no
    base span), ``live`` (spans of both whose value has fewer than
    ``example_owners`` distinct owners) and ``repositories``: about how many
    hold the most copied string of few owners here, 0 without any.  Only owners
    decide, as a real key may lie in all repositories of its owner; the
    repositories tell such strings from those kept in one place.  A null text
    counts as empty, a null owner as one owner of its own.  Ids may be null or
    repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = materialize(
        docs.select(
            F.col(id_col),
            F.xxhash64(text).alias("text_hash"),
            F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
            F.col(repository_col).cast("string").alias("repository"),
            scan(text).alias("found"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    each = scanned.select("row", "owner", "repository", F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
    # Two steps of counting: the first meets each value once per owner, however often it occurs.
    held = each.groupBy("value", "owner").agg(F.approx_count_distinct("repository").alias("repositories"))
    owners = held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = each.join(owners.where(F.col("owners") < example_owners), "value").groupBy("row").agg(
        F.array_sort(F.collect_list("span")).alias("few"), F.max("repositories").alias("repositories")
    )
    few = F.coalesce("few", F.array().cast(f"array<{_SPAN}>"))
    return (
        scanned.join(live, "row", "left")
        .withColumns({"base": F.filter("found", lambda s: s["kind"] < 3), "few": few})
        .withColumn("added", apart(F.filter("few", lambda s: s["kind"] == 3), F.col("base")))
        .select(
            id_col,
            "text_hash",
            "base",
            "added",
            F.array_sort(F.concat(F.filter("few", lambda s: s["kind"] < 3), "added")).alias("live"),
            F.coalesce("repositories", F.lit(0)).cast("long").alias("repositories"),
        )
    )


def masked(text: Column, found: Column, mask: str) -> Column:
    """``text`` with ``mask`` for each of the spans, given by start; spans that overlap get one mask together.

    The text is cut into blocks first: a stretch between two spans is then
    taken from its own blocks, not looked for from the start of the text.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))

    def joined(x: Column) -> Column:
        def stretch(start: Column, stop: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(x["blocks"], first + 1, F.floor(stop / BLOCK).cast("int") - first + 1), "")
            return F.substr(near, start - first * BLOCK + 1, stop - start)

        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(x["reach"], i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(stretch(before, span["start"]), F.lit(mask))).otherwise("")

        end = F.coalesce(F.get(x["reach"], F.size(x["reach"]) - 1), F.lit(0))
        return F.concat(F.array_join(F.transform(found, piece), ""), stretch(end, F.length(text)))

    reach = running(F.transform(found, lambda s: s["stop"]), F.greatest)
    return let(F.struct(blocks.alias("blocks"), reach.alias("reach")), joined)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mask``; all rows and columns stay."""
    id_col = columns.get("id_col", "doc_id")
    found = find_secrets(docs, text_col=text_col, **columns).where(F.size("live") > 0)
    cuts = found.dropDuplicates([id_col, "text_hash"]).select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("live").alias("_live"))
    text = F.col(text_col)
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_hash"))
    joined = docs.join(cuts, same, "left")
    return joined.withColumn(text_col, F.when(F.col("_live").isNotNull(), masked(text, F.col("_live"), mask)).otherwise(text)).select(*docs.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        F.col("repositories").alias("n_repositories"),
    )
