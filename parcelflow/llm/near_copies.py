"""Join documents whose sets of word shingles are similar, and group them.

Two documents link when the Jaccard similarity of their sets reaches a bound.
The join is exact and runs in four steps:

1. Shingles found in one document only cannot be shared. A document in which
   they are too many links with nothing, and is done.
2. The others become points: shingles are hashed to groups, and the counts per
   group are the coordinates. Documents with equal sets are one point.
3. Order all shingles from rare to frequent: two similar sets share one of
   their first ones, so only points with such a shingle in common meet. They are
   first compared with the lowest point of each shingle. Then one pair is compared
   for every two groups that met, again as long as that finds many links. So a
   large group of near copies is joined by few pairs.
4. Points that met but are still in different groups are joined through R-tree
   leaves: the sum of the smaller counts bounds the overlap of two points, and
   the sum over the leaves' largest counts bounds that of all their points.
   Surviving pairs are verified on the sets where they are found. A task hands
   on only links that join two groups, so fewer than it has points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.components import connected_components
from parcelflow.llm.hashing import grouped, in_small_batches, mix, words_of
from parcelflow.session import fresh_folder

SHINGLE = 5  # words
PERCENT = 75  # least Jaccard similarity
GROUPS = 256  # coordinates of a point
BLOCKS_PER_PARTITION = 4  # a task holds one block at a time
TASK_SHINGLES = 400_000  # shingles held by a scan task before it sends them
CELLS = 1 << 17  # counters that tell rare shingles from frequent ones
LEAF = 64  # points
PART = 2048  # points that a task joins at once; more are split into pairs of parts
WORTH = 10  # rounds of single pairs between groups go on while one in so many links
SETTLED = np.iinfo(np.int64).min  # stands for documents that need no answer


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


def shared_shingles(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, and n_shared: how many of them other documents have too.

    n_shared may count a few too many, never too few: shingles are compared by
    32 bits within their block. Repeats inside a scan task are settled there,
    so a frequent shingle adds one entry per task to its block.
    """
    blocks = BLOCKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = blocks // BLOCKS_PER_PARTITION  # tasks that add up the counts of their documents
    names = ["block", "keys", "docs", "totals"]

    def deal_out(hashes: np.ndarray, doc: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], doc[order]
        once = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][: len(hashes)]
        hashes, doc = hashes[once], doc[once]
        starts, sizes = _runs(hashes)
        repeated = np.repeat(sizes > 1, sizes)
        totals = np.stack([ids, np.bincount(doc, minlength=len(ids)), np.bincount(doc[repeated], minlength=len(ids))])
        owner = np.where(sizes > 1, SETTLED, ids[doc[starts]])
        place = (hashes[starts] >> np.uint64(32)) * np.uint64(blocks)
        keys = (place & np.uint64(0xFFFFFFFF)).astype(np.uint32) ^ hashes[starts].astype(np.uint32)
        block = (place >> np.uint64(32)).astype(np.int32)
        cuts, lengths = _runs(block)
        rows = [(int(block[c]), keys[c : c + n].tobytes(), owner[c : c + n].tobytes(), None) for c, n in zip(cuts, lengths)]
        rows.append((int(mix(ids[:1].view(np.uint64))[0] % np.uint64(blocks)), b"", b"", totals.astype(np.int64).tobytes()))
        types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, count = [], [], 0
        for batch in grouped(batches):
            hashes, text = words_of(batch.column("text"), lower=True).shingles(size)
            held.append((hashes, text + sum(map(len, ids))))
            ids.append(batch.column("doc_id").to_numpy())
            count += len(hashes)
            if count >= TASK_SHINGLES:
                yield deal_out(*map(np.concatenate, zip(*held)), np.concatenate(ids))
                held, ids, count = [], [], 0
        if ids:
            yield deal_out(*map(np.concatenate, zip(*held)), np.concatenate(ids))

    def count(table: pa.Table) -> pa.Table:
        keys, doc = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint32), ("docs", np.int64)))
        order = np.argsort(keys, kind="stable")
        _, sizes = _runs(keys[order])
        found = doc[order][np.repeat(sizes > 1, sizes)]
        found, times = np.unique(found[found != SETTLED], return_counts=True)
        totals = [np.frombuffer(t, np.int64).reshape(3, -1) for t in table.column("totals").to_pylist() if t]
        rows = np.concatenate([np.stack([found, np.zeros_like(found), times]), *totals], axis=1)
        owner = (mix(rows[0].view(np.uint64)) % np.uint64(owners)).astype(np.int64)
        rows, owner = rows[:, np.argsort(owner, kind="stable")], np.sort(owner)
        cuts, lengths = _runs(owner)
        packed = [rows[:, c : c + n].tobytes() for c, n in zip(cuts, lengths)]
        return pa.table([pa.array(owner[cuts]), pa.array(packed, pa.binary())], ["owner", "rows"])

    def total(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(r, np.int64).reshape(3, -1) for r in table.column("rows").to_pylist()], axis=1)
        ids, place = np.unique(rows[0], return_inverse=True)
        n_shingles, n_shared = np.zeros_like(ids), np.zeros_like(ids)
        np.maximum.at(n_shingles, place, rows[1])
        np.add.at(n_shared, place, rows[2])
        return pa.table([pa.array(c) for c in (ids, n_shingles, n_shared)], ["doc_id", "n_shingles", "n_shared"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return (
        in_small_batches(texts).mapInArrow(deal, "block int, keys binary, docs binary, totals binary")
        .groupBy("block").applyInArrow(count, "owner long, rows binary")
        .groupBy("owner").applyInArrow(total, "doc_id long, n_shingles long, n_shared long")
    )


def shingle_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n, shingles (sorted hashes) and set_hash of every document with words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            hashes, text = words_of(batch.column("text"), lower=True).shingles(size)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            rows = []
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), cuts, cuts[1:]):
                if end > begin:
                    own = np.unique(hashes[begin:end])
                    mark = np.array([mix(own).sum(), mix(own ^ np.uint64(1)).sum()]).tobytes()
                    rows.append((doc_id, len(own), own.tobytes(), mark))
            if rows:
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                names = ["doc_id", "n", "shingles", "set_hash"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return in_small_batches(docs).mapInArrow(build, "doc_id long, n long, shingles binary, set_hash binary")


def _frequencies(points: DataFrame) -> np.ndarray:
    """Shingles of all points per hash cell. Only CELLS numbers reach the driver, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "uses"])

    uses = points.select("shingles").mapInArrow(count, "cell long, uses long").groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas()
    frequencies = np.zeros(CELLS, np.int64)
    frequencies[uses["cell"].to_numpy(np.int64)] = uses["uses"]
    return frequencies


def _first_shingles(points: DataFrame, percent: int) -> DataFrame:
    """Rows (shingle, id, n): two sets that reach the similarity share one of these.

    The order is by the frequency of the shingle's cell, then by hash. Any fixed
    order gives the same links; this one makes few unlike documents meet.
    """
    frequencies = _frequencies(points)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            lengths = sizes - -(-percent * sizes // 100) + 1
            taken = []
            for shingles, length in zip(batch.column("shingles").to_pylist(), lengths):
                shingles = np.frombuffer(shingles, np.uint64)  # sorted, so a stable sort breaks ties by hash
                order = np.argsort(frequencies[(shingles % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                taken.append(shingles[order[:length]].view(np.int64))
            if taken:
                rows = [np.concatenate(taken), np.repeat(ids, lengths), np.repeat(sizes, lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["shingle", "id", "n"])

    return points.select("id", "n", "shingles").mapInArrow(take, "shingle long, id long, n long")


def verify(pairs: DataFrame, points: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = points.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = points.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def join_points(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], held: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Links (2, m) that join the groups of similar points, found through R-tree leaves.

    Row i of held tells which of the first shingles met here point i has; two similar
    points have one in common. Groups that a link has joined are one from then on, so
    there are fewer links than points, and pairs inside a group are not compared.
    """
    order = np.argsort([len(own) for own in sets], kind="stable")
    ids, groups, held, sets = ids[order], groups[order], held[order], [sets[i] for i in order]
    sizes, shingles = np.array([len(own) for own in sets]), np.concatenate(sets)
    first = np.r_[0, np.cumsum(sizes)]
    cell = np.repeat(np.arange(len(ids)) * GROUPS, sizes) + (shingles % np.uint64(GROUPS)).astype(np.int64)
    counts = np.bincount(cell, minlength=len(ids) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
    names, shingles = np.unique(shingles, return_inverse=True)
    starts = np.arange(0, len(ids), LEAF)
    highest = np.maximum.reduceat(counts, starts)
    smallest, largest = sizes[starts], sizes[np.minimum(starts + LEAF, len(ids)) - 1]
    least = lambda a, b: percent * (a + b) / (100 + percent)  # overlap that the similarity needs
    column = np.zeros(len(names), np.int64)  # of a leaf's shingles in `has`; 0 for all others
    found = []
    for i, start in enumerate(starts):
        end = min(start + LEAF, len(ids))
        own, inside = slice(start, end), shingles[first[start] : first[end]]
        used = np.unique(inside)
        column[used] = np.arange(1, len(used) + 1)
        has = np.zeros((end - start, len(used) + 1), np.uint8)
        has[np.repeat(np.arange(end - start), sizes[own]), column[inside]] = 1
        bound = np.minimum(highest[i], highest[i:]).sum(axis=1)
        near = (100 * largest[i] >= percent * smallest[i:]) & (bound >= least(smallest[i], smallest[i:]))
        for other in starts[i:][near]:
            stop = min(other + LEAF, len(ids))
            them = slice(other, stop)
            x, y = np.nonzero((groups[own, None] != groups[None, them]) & (held[own] @ held[them].T > 0))
            good = np.minimum(counts[own][x], counts[them][y]).sum(axis=1) >= least(sizes[own][x], sizes[them][y])
            if not good.any():
                continue
            x, y = x[good], y[good]
            shared = has[:, column[shingles[first[other] : first[stop]]]]
            both = np.add.reduceat(shared, first[other:stop] - first[other], axis=1, dtype=np.int64)[x, y]
            similar = 100 * both >= percent * (sizes[own][x] + sizes[them][y] - both)
            for a, b in zip(x[similar] + start, y[similar] + other):
                if groups[a] != groups[b]:
                    groups[groups == groups[b]] = groups[a]
                    found.append((min(ids[a], ids[b]), max(ids[a], ids[b])))
        column[used] = 0
    return np.array(found, np.int64).reshape(-1, 2).T


def _join_meetings(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among rows (first, part, id, component, shingles, common) of equal first and part."""
    blocks = BLOCKS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending"), ("part", "ascending")])
        first, part, ids, groups = (table.column(c).to_numpy() for c in ("first", "part", "id", "component"))
        common = table.column("common").combine_chunks()
        lengths, shingles = common.value_lengths().to_numpy(), common.flatten().to_numpy()
        ends = np.cumsum(lengths)
        starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (part[1:] != part[:-1])])
        links = [np.zeros((2, 0), np.int64)]
        for begin, end in zip(starts, [*starts[1:], len(ids)]):
            own = slice(begin, end)
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles")[begin:end].to_pylist()]
            names, place = np.unique(shingles[ends[begin] - lengths[begin] : ends[end - 1]], return_inverse=True)
            held = np.zeros((end - begin, len(names)), np.float32)
            held[np.repeat(np.arange(end - begin), lengths[own]), place] = 1
            links.append(join_points(ids[own], groups[own], sets, held, percent))
        return pa.table([pa.array(p) for p in np.unique(np.concatenate(links, axis=1), axis=1)], ["a", "b"])

    block = F.pmod(F.xxhash64("first", "part"), F.lit(blocks))
    return rows.groupBy(block.alias("block")).applyInArrow(join, "a long, b long").distinct()


def _partners(placed: DataFrame, number: int, percent: int) -> DataFrame:
    """One pair (a, b) for every two groups that share a shingle: points that share the most.

    Each shingle offers one of its points, drawn anew for every number.
    """
    drawn = F.min_by(F.struct("id", "n", "component"), F.xxhash64("id", F.lit(number)))
    offers = placed.groupBy("shingle").agg(drawn.alias("other"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    alike = F.expr(f"component <> other.component and 100 * least(n, other.n) >= {percent} * greatest(n, other.n)")
    shared = placed.join(offers, "shingle").where(alike).groupBy("component", "other", "id").count()
    best = shared.groupBy("component", "other.component").agg(F.max(F.struct("count", "id", F.col("other.id").alias("other"))).alias("best"))
    return best.select(F.least("best.id", "best.other").alias("a"), F.greatest("best.id", "best.other").alias("b")).distinct()


def near_copies(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links, itself included.

    A text with fewer than `size` words is one shingle by itself. Null and empty
    texts, and texts without words, have no shingles and link with nothing.
    Rows that repeat a doc_id give one row; rows without doc_id are left out.
    """
    folder = fresh_folder(spark, "near-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    totals = stored(shared_shingles(docs, size), "totals")
    linkable = totals.where(f"n_shingles > 0 and 100 * n_shared >= {percent} * n_shingles").select("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(linkable.hint("shuffle_hash"), "doc_id")
    sets = stored(shingle_sets(texts, size), "sets")
    equal = sets.groupBy("set_hash").agg(F.min("doc_id").alias("id"))
    members = sets.select("doc_id", "set_hash").join(equal, "set_hash").select("doc_id", "id").distinct()
    points = stored(sets.withColumnRenamed("doc_id", "id").join(equal, ["set_hash", "id"], "left_semi").drop("set_hash"), "points")

    first = _first_shingles(points, percent)
    meeting = first.groupBy("shingle").agg(F.min(F.struct("id", "n")).alias("first"), F.count(F.lit(1)).alias("met")).where("met > 1")
    met = stored(first.join(meeting, "shingle"), "met")
    alike = F.expr(f"100 * least(n, first.n) >= {percent} * greatest(n, first.n) and id <> first.id")
    links = verify(met.where(alike).select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct(), points, percent)
    groups, number = stored(connected_components(links), "groups"), 0
    known = lambda: groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    place = lambda: met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    while True:  # large groups of copies grow together here, so that their pairs need not be listed below
        pairs = stored(_partners(place(), number, percent), f"partners-{number}")
        links = stored(verify(pairs, points, percent), f"links-{number}")
        tried, found = pairs.count(), links.count()
        number += 1
        if found:
            groups = stored(connected_components(known().unionByName(links)), f"groups-{number}")
        if found * WORTH < tried or not found:
            break

    # Shingles of which the same point is the lowest are joined together: mostly those of one passage.
    meetings = place().groupBy(F.col("first.id").alias("first"), "id", "n", "component").agg(F.collect_list("shingle").alias("common"))
    apart = (meetings.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("met"))
             .where("low < high").select("first", F.ceil(F.col("met") / PART).alias("parts")))
    other = F.explode(F.expr("sequence(0L, parts - 1)"))
    rows = (
        meetings.join(apart, "first").select("*", F.expr("pmod(xxhash64(id), parts)").alias("own"), other.alias("other"))
        .withColumn("part", F.expr("least(own, other) * parts + greatest(own, other)"))
        .join(points.select("id", "shingles"), "id")
    )
    more = _join_meetings(rows.drop("parts", "own", "other", "n"), percent)
    groups = connected_components(known().unionByName(more))
    return (
        totals.join(members, "doc_id", "left").join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
    )
