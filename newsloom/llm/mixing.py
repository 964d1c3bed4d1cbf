"""Mixing sources to target weights, where documents may belong to several sources.

Documents are first summed up by membership pattern (the set of sources they
belong to). Words then flow from patterns to source quotas at least cost, the
cost of repeating a pattern rising with every repetition. The flow says how
often each pattern is taken; which documents get the last, partial repetition
is decided by a seeded hash. Only patterns and sources, never documents, reach
the driver.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.frames import read_text_table, stored, without

MAX_REPEATS = 3
#: Where a goal falls among at most this many documents, they are weighed one by one.
GROUP = 1000
#: Bits of the seeded hash that orders documents.
BITS = 60
_WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: dict, weights: dict, total: float, most: float = MAX_REPEATS) -> dict:
    """Shares ``total`` by weight; no source gets over ``most`` times its size.

    What exceeds a limit is shared again among the others by weight, until none
    is above its limit. If all reach it, the rest of ``total`` stays unshared.
    """
    out, free, left = {}, set(sizes), float(total)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] > most * sizes[s] * weight}
        if not full:
            return out | {s: left * weights[s] / weight if weight else 0.0 for s in free}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def least_cost_flow(supply: dict[tuple, int], quota: dict, repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words taken from each pattern so that quotas fill at the least cost of repetition.

    ``supply`` holds the words of each pattern, a tuple of sources. Its first
    use is free and each further one costs more, so paths that augment the flow
    are found repetition by repetition: no cheaper one is left when the next
    opens.
    """
    sent: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in supply}
    members: dict = {}
    for p in supply:
        for s in p:
            members.setdefault(s, []).append(p)
    room = {s: int(round(quota[s])) for s in members}
    for _ in range(repeats):
        for start, words in supply.items():
            left = words
            while left > 0:
                came, todo, goal = {start: None}, deque([start]), ()
                while todo and not goal:
                    p = todo.popleft()
                    for s in p:
                        if ("to", s) in came:
                            continue
                        came["to", s] = p
                        if room[s] > 0:
                            goal = (s,)
                            break
                        for q in members[s]:
                            if q not in came and sent[q][s] > 0:
                                came[q] = ("to", s)
                                todo.append(q)
                if not goal:
                    break
                path, at = [], ("to", *goal)
                while at is not None:
                    path.append(at)
                    at = came[at]
                # path: quota, pattern, quota it gives up, pattern, ..., start
                amount = min([left, room[goal[0]], *(sent[path[i - 1]][path[i][1]] for i in range(2, len(path), 2))])
                for i in range(0, len(path), 2):
                    sent[path[i + 1]][path[i][1]] += amount
                    if i:
                        sent[path[i - 1]][path[i][1]] -= amount
                room[goal[0]] -= amount
                left -= amount
    return {p: sum(to.values()) for p, to in sent.items()}


def _fill(units: list[tuple[int, int]], goal: int) -> list[int]:
    """Takes, in hash order, each unit that still fits, and a last one if that ends nearer the goal."""
    taken, over = [], []
    for mark, size in sorted(units):
        if size <= goal:
            goal -= size
            taken.append(mark)
        else:
            over.append((size, mark))
    return taken + [mark for size, mark in sorted(over)[:1] if size < 2 * goal]


def _choose(slim: DataFrame, goals: dict[str, int]) -> dict[str, tuple[int, list[int]]]:
    """For each pattern, hashes that hold about its goal of words: all below a limit, and a few more.

    The range of hashes is cut into 1024 parts, and the part in which the goal
    falls is cut again until it holds few documents, which are then weighed one
    by one. Each step sums over all documents but returns 1024 rows a pattern.
    """
    spark, chosen, level = slim.sparkSession, {}, 0
    open_at = {p: (0, goal) for p, goal in goals.items() if goal > 0}
    while open_at:
        here = spark.createDataFrame([(p, at) for p, (at, _) in open_at.items()], "pattern string, part bigint")
        inside = slim.join(F.broadcast(here), "pattern").where(F.shiftright("mark", BITS - 10 * level) == F.col("part"))
        last = 10 * (level + 1) >= BITS
        rows = (inside.groupBy("pattern", F.shiftright("mark", BITS - 10 * (level + 1)).alias("part"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("pattern", "part").collect())
        few, wide = {}, {}
        for p, (_, goal) in open_at.items():
            own = [r for r in rows if r.pattern == p]
            i = 0
            while i < len(own) and own[i]["size"] <= goal:
                goal -= own[i]["size"]
                i += 1
            if i == len(own):
                chosen[p] = (1 << BITS if not level else open_at[p][0] + 1 << BITS - 10 * level, [])
            elif own[i].n > GROUP and not last:
                wide[p] = (own[i].part, goal)
            else:
                # Parts around it join in as long as few documents are held, for a closer fit.
                end, n = i, own[i].n
                while i and n + own[i - 1].n <= GROUP // 2:
                    i -= 1
                    n, goal = n + own[i].n, goal + own[i]["size"]
                while end + 1 < len(own) and n + own[end + 1].n <= GROUP:
                    end += 1
                    n += own[end].n
                few[p] = (own[i].part, own[end].part, goal)
        level, open_at = level + 1, wide
        if few:
            here = spark.createDataFrame([(p, a, b) for p, (a, b, _) in few.items()], "pattern string, a bigint, b bigint")
            units = (slim.join(F.broadcast(here), "pattern")
                     .where(F.shiftright("mark", BITS - 10 * level).between(F.col("a"), F.col("b")))
                     .groupBy("pattern", "mark").agg(F.sum("size").alias("size")).collect())
            for p, (part, _, goal) in few.items():
                chosen[p] = (part << BITS - 10 * level, _fill([(r.mark, r["size"]) for r in units if r.pattern == p], goal))
    return chosen


def mix(docs: DataFrame, quota: dict, doc_id: str = "doc_id", sources: str = "sources", size: str = "size",
        repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``: how often the mix repeats each document, 0 to ``repeats``.

    ``sources`` is an array of the sources a document belongs to (NULL is a
    source too; an empty or NULL array is never taken), ``size`` its words, and
    ``quota`` the words wanted from each source. The same rows and seed always
    give the same mix. Rows with equal ids, or without one, share a hash and are
    taken or left together.
    """
    base = without(docs, ["copies"])
    members = F.coalesce(F.array_sort(F.array_distinct(F.col(sources))), F.array().cast("array<string>"))
    keyed = {"pattern": F.to_json(members), "mark": F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 64 - BITS)}
    slim = stored(docs.select(keyed["pattern"].alias("pattern"), members.alias("members"), keyed["mark"].alias("mark"),
                              F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size")))
    patterns = slim.groupBy("pattern", "members").agg(F.sum("size").alias("size")).orderBy("pattern").collect()
    flow = least_cost_flow({tuple(r.members): r["size"] for r in patterns}, quota, repeats)
    shares = {r.pattern: divmod(flow[tuple(r.members)], r["size"]) if r["size"] else (0, 0) for r in patterns}
    chosen = _choose(slim.select("pattern", "mark", "size"), {p: rest for p, (_, rest) in shares.items()})
    plan = docs.sparkSession.createDataFrame(
        [(p, whole, *chosen.get(p, (0, []))) for p, (whole, _) in shares.items()],
        "mix_pattern string, mix_whole int, mix_limit bigint, mix_more array<bigint>")
    once_more = (keyed["mark"] < F.col("mix_limit")) | F.array_contains("mix_more", keyed["mark"])
    # The plan holds one row a pattern with at most GROUP hashes, all of which were just on the driver.
    return (base.join(F.broadcast(plan), keyed["pattern"] == F.col("mix_pattern"), "left")
            .select(*base.columns, (F.col("mix_whole") + once_more.cast("int")).alias("copies")))


def source_weights(sources: list) -> dict:
    """The default weights 5, 2, 1, repeating over the sources by code point, NULL last."""
    return {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def _sized(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    """``docs`` with ``size`` in words, the size of each source, and its target."""
    sized = without(docs, ["size"]).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint"))
    sizes = {r.source: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return sized, sizes, share_targets(sizes, source_weights(list(sizes)), sum(sizes.values()))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents the mix takes, with ``copies`` (1 to 3) to repeat each in training."""
    sized, _, targets = _sized(docs)
    mixed = mix(sized.withColumn("mix_sources", F.array("source")), targets, sources="mix_sources")
    return mixed.where("copies > 0").drop("mix_sources", "size")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized, sizes, targets = _sized(docs)
    totals = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double")
    mixed = mix(sized.select("doc_id", "size", "source", F.array("source").alias("sources")), targets)
    return (mixed.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("name")), "left")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
