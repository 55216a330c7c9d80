"""Exact Jaccard join of documents on word shingles, with grouped prefixes.

1. Shingles meet their equals in the rest of the corpus.  Only shingles that
   at least two documents share come back to their documents.
2. A document's shingles are ordered from rare to frequent.  Two documents
   that are similar enough share a shingle among the first few (the prefix).
   Where more shingles occur nowhere else than the prefix is long, the
   document is alone and drops out; mostly near copies remain.
3. Documents with one set form a class, classes with one prefix and size form
   a group.  Groups that share a prefix shingle gather in neighbourhoods.
4. A neighbourhood is dealt into blocks, and each pair of blocks is verified
   in a task of its own, so that no neighbourhood has to fit into one task.
   Of the verified links a block pair returns as many as connect its classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shingles import SHINGLE_WORDS, shingle_sets
from tessera.session import materialize, read_table

#: Two documents link from this similarity on, in per cent.
MIN_PERCENT = 80

#: Classes of a neighbourhood that one side of a block pair holds, about.
BLOCK_ROWS = 512

#: Documents of one exchange unit; their number within it takes the low 16 bits of a shingle.
UNIT_ROWS = 4096

_LOW = np.uint64(0xFFFF)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``size`` shares at least with any set it links to."""
    return -(-size * percent // 100)


def shared_shingles(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """For each unit of documents its ids, set sizes and shared shingles.

    Every shingle is a 64-bit number: 48 bits of hash and the place of its
    document in the unit.  They travel sorted, in one array for each unit and
    range of hashes.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = np.uint64(2**64 // buckets + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for whole in batches:
            for start in range(0, len(whole), UNIT_ROWS):
                batch = whole.slice(start, UNIT_ROWS)
                sets = list(shingle_sets(batch.column(1), width))
                packed = np.concatenate([(s & ~_LOW) | np.uint64(i) for i, s in enumerate(sets)])
                packed.sort()
                edges = np.searchsorted(packed, np.arange(1, buckets, dtype=np.uint64) * step)
                ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
                sizes = np.array([len(s) for s in sets], np.int64)
                unit = (part << 32) + number
                number += 1
                rows = [x.tobytes() for x in np.split(packed, edges)]
                head = [np.concatenate((ids, sizes)).tobytes()] + [None] * (buckets - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), pa.array([unit] * buckets, pa.int64()), pa.array(rows, pa.binary()), pa.array(head, pa.binary())],
                    ["bucket", "unit", "shingles", "head"],
                )

    def count(group: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        every = np.concatenate(arrays) >> np.uint64(16)
        order = np.argsort(every, kind="stable")
        first = np.flatnonzero(np.diff(every[order], prepend=np.uint64(2**63)))
        holders = np.empty(len(every), np.uint32)
        holders[order] = np.repeat(np.diff(np.append(first, len(every))), np.diff(np.append(first, len(every))))
        out, at = [], 0
        for array in arrays:
            n = holders[at : at + len(array)]
            out.append((array[n > 1].tobytes(), n[n > 1].tobytes()))
            at += len(array)
        return pd.DataFrame({"unit": group["unit"], "shingles": [x[0] for x in out], "holders": [x[1] for x in out], "head": group["head"]})

    cuts = docs.select(id_col, text_col).mapInArrow(cut, "bucket int, unit long, shingles binary, head binary")
    return cuts.groupBy("bucket").applyInPandas(count, "unit long, shingles binary, holders binary, head binary")


def prefixes(docs: DataFrame, percent: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``id``, ``n`` (set size) and, if it may have a partner,
    ``shared`` (its shared shingles), ``prefix`` and hashes of both."""

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        head = np.frombuffer(next(x for x in group["head"] if x), np.int64)
        ids, sizes = np.split(head, 2)
        shingles = np.concatenate([np.frombuffer(x, np.uint64) for x in group["shingles"]])
        holders = np.concatenate([np.frombuffer(x, np.uint32) for x in group["holders"]])
        row = (shingles & _LOW).astype(np.int64)
        values = (shingles >> np.uint64(16)).astype(np.int64)
        order = np.lexsort((values, holders, row))
        values, ends = values[order], np.cumsum(np.bincount(row, minlength=len(ids)))
        out = []
        for i, (end, size) in enumerate(zip(ends, sizes, strict=True)):
            own = values[ends[i - 1] if i else 0 : end]
            length = size - least_overlap(size, percent) + 1 - (size - len(own))  # alone ones come first
            if size and length > 0:
                out.append((ids[i], size, np.sort(own).tobytes(), own[:length].tolist()))
            else:
                out.append((ids[i], size, None, None))
        return pd.DataFrame(out, columns=["id", "n", "shared", "prefix"])

    shared = shared_shingles(docs.where(F.col(id_col).isNotNull()), width, id_col, text_col)
    return shared.groupBy("unit").applyInPandas(gather, "id long, n long, shared binary, prefix array<long>")


def verify(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect the linked classes of one block pair.

    Overlaps come from products of 0/1 matrices over slices of the shingles.
    """
    rows = rows.sort_values(["n", "id"], ignore_index=True)
    sets = [np.frombuffer(x, np.int64) for x in rows["shared"]]
    sizes, ids, count = rows["n"].to_numpy(), rows["id"].to_numpy(), len(rows)
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    overlap = np.zeros((count, count), np.float32)  # whole numbers, exact up to 2**24
    for start in range(0, len(every), 4096):
        a, b = np.searchsorted(place, (start, start + 4096))
        held = np.zeros((count, min(4096, len(every) - start)), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        overlap += held @ held.T
    inter = overlap.astype(np.int64)
    linked = 100 * inter >= percent * (sizes[:, None] + sizes[None, :] - inter)
    links, left = [], set(range(count))
    while left:  # a breadth-first walk along the links
        root = left.pop()
        queue = [root]
        while queue:
            at = queue.pop()
            for x in [x for x in np.flatnonzero(linked[at]) if x in left]:
                left.remove(x)
                queue.append(x)
                links.append((ids[at], ids[x]))
    return links


def similar_documents(
    docs: DataFrame, percent: int = MIN_PERCENT, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Set size and component of every document.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.  Documents without
    words link with nothing; rows that repeat an id count as one document;
    rows without an id have neither size nor component.  ``docs`` should be a
    stored table: its partitions are read again if an executor is lost.
    """
    found = materialize(prefixes(docs, percent, width, id_col, text_col))
    whole = F.length("shared") == 8 * F.col("n")  # a shingle that no other document has sets a document apart
    same = F.when(whole, F.xxhash64("shared")).otherwise(F.xxhash64("id", "shared"))
    near = found.where("prefix is not null").withColumn("same", same)
    classes = near.groupBy("same").agg(F.min("id").alias("top"))
    # One row of each class speaks for it; the others hang on it by a link.
    copies = near.select("id", "same").join(classes, "same").where("id != top").select(F.col("id").alias("a"), F.col("top").alias("b"))
    speakers = near.select("id", "same", "n", "prefix").join(classes.select(F.col("top").alias("id"), "same"), ["id", "same"])
    tops = materialize(speakers.dropDuplicates(["id"]).withColumn("group", F.xxhash64("prefix", "n")))
    groups = tops.groupBy("group").agg(F.first("prefix").alias("prefix"))
    entries = groups.select("group", F.explode("prefix").alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.min("group").alias("hub"), F.count("*").alias("size")).where("size > 1")
    meeting = entries.join(hubs, "shingle").select(F.col("group").alias("a"), F.col("hub").alias("b"))
    around = components(meeting)
    placed = tops.join(around, tops["group"] == around["node"], "left").select("id", "same", F.coalesce("component", "group").alias("near"))
    counts = placed.groupBy("near").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    places = placed.join(counts.select("near", blocks.alias("blocks")), "near")
    # The sets themselves, which are large, move only now.
    pairs = near.select("id", "same", "n", "shared").join(places, ["id", "same"]).select("near", "id", "n", "shared", own.alias("own"), other)
    dealt = pairs.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    check = lambda rows: pd.DataFrame(verify(rows, percent), columns=["a", "b"])
    links = dealt.groupBy("near", "low", "high").applyInPandas(check, "a long, b long")
    reached = components(links.union(copies))
    sizes = found.select("id", "n").dropDuplicates(["id"])
    result = sizes.join(reached, sizes["id"] == reached["node"], "left").select("id", "n", F.coalesce("component", "id").alias("component"))
    return docs.select(F.col(id_col)).join(result, F.col(id_col) == F.col("id"), "left").select(
        id_col, F.col("n").alias("n_shingles"), F.col("component").alias("component_id")
    )


def one_of_each(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with the smallest id of every component; rows without an id stay."""
    groups = similar_documents(docs, **options)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
