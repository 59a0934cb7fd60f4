"""Mix overlapping sources towards target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources are one pattern. The flow network holds only
patterns and sources: a pattern can give its words once for free and again at a rising price, each
source takes words from its patterns up to its target. The cheapest full flow therefore repeats as
little as possible and repeats evenly. The words a pattern gives become whole documents: everything so
many times, and once more the first documents in a seeded order until the words are used up.

Rules for odd input: a null size counts as 0; a document without sources forms a pattern that gives
nothing; a null source is a source of its own, last in order; repeated rows are separate documents; an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.sources.shared import keep
from dailyseries.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17
# The seeded order is cut into this many pieces, so that no task sorts a whole pattern.
PIECES = 4096
# Documents past the cut among which the last words are sought.
LAST_DOCUMENTS = 2000
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Words wanted from each source: all words shared by weight, none above ``most`` times its size.

    What a source cannot take is shared again among the others by weight, until none is above.
    """
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]} if weight else set()
        if not full:
            for i in free:
                out[i] = left * weights[i] / weight if weight else 0.0
            break
        for i in full:
            out[i] = float(most * sizes[i])
            left -= out[i]
        free -= full
    return out


def cheapest_flow(arcs: list[tuple[int, int, int, int]], nodes: int, start: int, end: int) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost)`` of a cheapest greatest flow.

    Sends flow along a cheapest path again and again; node prices keep all reduced costs at 0 or more.
    """
    to, room, cost, out = [], [], [], [[] for _ in range(nodes)]
    for a, b, capacity, price in arcs:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y), room.append(c), cost.append(p)
    prices = [0] * nodes
    while True:
        reach, via, heap = {start: 0}, {}, [(0, start)]
        while heap:
            d, x = heapq.heappop(heap)
            if d > reach[x]:
                continue
            for e in out[x]:
                new = d + cost[e] + prices[x] - prices[to[e]]
                if room[e] > 0 and new < reach.get(to[e], float("inf")):
                    reach[to[e]], via[to[e]] = new, e
                    heapq.heappush(heap, (new, to[e]))
        if end not in reach:
            return [arcs[i][2] - room[2 * i] for i in range(len(arcs))]
        far = max(reach.values())
        prices = [p + reach.get(x, far) for x, p in enumerate(prices)]
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = to[via[x] ^ 1]
        sent = min(room[e] for e in path)
        for e in path:
            room[e] -= sent
            room[e ^ 1] += sent


def route(patterns: list[tuple[tuple, int]], wanted: dict, most: int = MOST_REPEATS) -> list[int]:
    """Words that each pattern ``(sources, size)`` gives so that sources come closest to ``wanted``."""
    names = list(wanted)
    at = {name: 2 + len(patterns) + i for i, name in enumerate(names)}
    arcs = [(0, 2 + i, size, again) for i, (_, size) in enumerate(patterns) for again in range(most)]
    arcs += [(2 + i, at[s], most * size, 0) for i, (sources, size) in enumerate(patterns) for s in sources]
    arcs += [(at[s], 1, round(wanted[s]), 0) for s in names]
    flow = cheapest_flow(arcs, 2 + len(patterns) + len(names), 0, 1)
    return [sum(flow[most * i : most * (i + 1)]) for i in range(len(patterns))]


def _last_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in seeded order while they fit into the words still missing."""
    rows = rows.sort_values(["draw", "size", "id"], kind="stable")
    left, more = int(rows["missing"].iloc[0]) if len(rows) else 0, []
    for size in rows["size"]:
        more.append(int(0 < size <= left))
        left -= size * more[-1]
    return rows.assign(copies=rows["copies"] + more)[["id", "pattern", "size", "copies"]]


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED
) -> tuple[DataFrame, dict]:
    """Copies of every document in the mix, and ``{source: (size, target)}``.

    ``docs`` has ``id``, ``size`` (words) and ``sources`` (array of names). Sources in code point order
    take the weights in turn. The result has ``id``, ``pattern`` (the document's sources in order), ``size``
    and ``copies``. Only one row per pattern reaches the driver.
    """
    spark = docs.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1)
    staged = keep(
        docs.select(
            "id",
            F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))).alias("pattern"),
            F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
            draw.alias("draw"),
            F.shiftright(draw, 51).cast("int").alias("piece"),
        )
    )
    pieces = keep(staged.groupBy("pattern", "piece").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
    patterns = [(tuple(r["pattern"] or ()), r["words"]) for r in pieces.groupBy("pattern").agg(F.sum("words").alias("words")).collect()]
    names = sorted({s for p, _ in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = [sum(words for p, words in patterns if s in p) for s in names]
    wanted = dict(zip(names, targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)))
    given = route(patterns, wanted, most)
    quota = spark.createDataFrame(
        [(list(p), *(divmod(g, words) if words else (0, 0))) for (p, words), g in zip(patterns, given)],
        "pattern array<string>, copies int, extra bigint",
    )

    # The piece in which a pattern's extra words end, and the pieces in which the last words are sought.
    order = Window.partitionBy("pattern").orderBy("piece")
    ends = pieces.join(F.broadcast(quota), "pattern").withColumn("past", F.sum("words").over(order)).where("past > extra")
    ends = ends.withColumn("before", F.sum("rows").over(order) - F.col("rows")).where(F.col("before") < LAST_DOCUMENTS)
    cuts = ends.groupBy("pattern").agg(
        F.min("piece").alias("first"), F.max("piece").alias("last"), F.min(F.struct("piece", F.col("past") - F.col("words"))).alias("full")
    )
    plan = quota.join(cuts, "pattern", "left").select(
        "pattern", "copies", "first", "last", (F.col("extra") - F.col("full.col2")).alias("missing")
    )
    planned = staged.join(F.broadcast(plan), "pattern")
    open_ = F.col("piece").between(F.col("first"), F.col("last")) & (F.col("missing") > 0)
    open_ = F.coalesce(open_, F.lit(False))
    more = F.coalesce(F.col("piece") < F.col("first"), F.lit(False)).cast("int")
    settled = planned.where(~open_).select("id", "pattern", "size", (F.col("copies") + more).alias("copies"))
    schema = planned.select("id", "pattern", "size", "copies").schema
    last = planned.where(open_).groupBy("pattern").applyInPandas(_last_documents, schema)
    return settled.unionByName(last), {s: (size, wanted[s]) for s, size in zip(names, sizes)}


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document, next to its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    mixed, sources = mix(docs.select(F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"), F.array("source").alias("sources")))
    facts = spark.createDataFrame([(s, size, target) for s, (size, target) in sources.items()], "source string, source_size bigint, target double")
    return mixed.join(F.broadcast(facts), F.col("pattern")[0].eqNullSafe(F.col("source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def repeat_by_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; their columns stay as they are.

    Rows that share an id are one document to the mix: each of them is taken as often as the first. A row
    without an id is taken once.
    """
    size = word_count(F.col(f"`{text}`"))
    rows = docs.select(F.col(f"`{key}`").alias("id"), size.alias("size"), F.array(f"`{source}`").alias("sources")).where("id IS NOT NULL")
    mixed, _ = mix(rows.groupBy("id").agg(F.max("size").alias("size"), F.min_by("sources", "sources").alias("sources")))
    copies = mixed.select(F.col("id").alias("__id"), F.col("copies").alias("__copies"))
    joined = docs.join(copies, F.col(f"`{key}`") == F.col("__id"), "left")
    times = F.coalesce("__copies", F.lit(1))
    repeated = joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.drop("__id", "__copies", "__copy")
