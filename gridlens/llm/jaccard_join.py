"""Exact grouping of near-duplicate documents by a metric-space join on Jaccard distance.

Documents are sets of word shingles; sets within a distance of 0.25 link. Equal sets count as one
point. The first pivots are single shingles: a set's nearest ones are its own, taken in one common
order with widespread shingles last. A set shares at least 6/7 of its shingles with a linked set of
its size or larger, and 3/4 with a smaller one. So the regions of its first seventh (and one more
shingle) are its home, those up to the first quarter its boundary window, and every linked pair meets
in a home region of its smaller set. ``reach`` is how many of a set's shingles are not before the
region's: two sets whose first common shingle is the region's share no more than that. Regions with
points of several groups are joined with one pivot each while that settles most of them, and then
recursively: some of their points become pivots, every other point is compared with them, and the
region splits in two around one pivot p. By the triangle inequality a point within 0.25 of p has all
its partners within 0.5, so points between 0.25 and 0.5 go to both sides and no pair is lost. The
recursion ends at regions where few points are at home or few lie outside the largest group: each of
those is a pivot. Points of one group need no comparison, nor do points that only a window brought
together, so thousands of near copies, or of texts around one passage, end after a few rounds.

Each set has a sketch: one bit per slot, flipped by every shingle that falls into it. Two sets differ
in at least as many shingles as their sketches do in bits. Most pairs that do not link show it there,
so texts are read only for pairs that link or nearly do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.llm.storage import freed_shuffles, stored
from gridlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Shingles that go last in the common order. Any choice gives the same result; the most widespread
#: ones keep regions small.
MAX_LAST = 1 << 17
MIN_SETS_IN_BATCH = 3
#: Size of the bit set that screens out texts which no pair needs.
SCREEN_BITS = 25
#: Regions with so few points at home, or outside their largest group, are not split any further.
LEAF_POINTS = 256
#: Pivots of a larger region in the first round; they double with each round.
FIRST_PIVOTS = 128
#: Rounds with a single pivot per region go on while each leaves less than this share to settle.
SETTLING = 0.75


def _point(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a whole set."""
    return int(np.sum(W.mix(shingles + np.uint64(len(shingles))), dtype=np.uint64).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """Whether each slot holds an odd number of the shingles; two to four slots per shingle, a power of two."""
    slots = 1 << max(3, (2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that the sets of two sketches differ in at least."""
    a, b = (np.frombuffer(x, np.uint8) for x in (a, b))
    n = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, n)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Set size, point, sketch and text key of every row; shingles that several points of a batch hold ride along."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, points, sketches, sets = [], [], [], {}
            for shingles in W.shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                points.append(_point(shingles))
                sketches.append(_sketch(shingles))
                sets.setdefault(points[-1], shingles)
            key, times = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= MIN_SETS_IN_BATCH
            blank = [None] * (len(counts) - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(points, pa.int64()),
                pa.array(sketches, pa.binary()), batch.column(2),
                pa.array([key[often].view(np.int64), *blank][:len(counts)], pa.list_(pa.int64())),
                pa.array([times[often], *blank][:len(counts)], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "point", "sketch", "text_key", "shared", "times"])

    return docs.select("doc_id", "text", _text_key()).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, point bigint, sketch binary, text_key bigint, shared array<bigint>, "
             "times array<bigint>")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _regions(docs: DataFrame, size: int, percent: int, last: np.ndarray) -> DataFrame:
    """Each point's regions with its ``size`` and ``reach``; copies in other batches repeat them."""
    place = np.argsort(last)
    known = last[place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, points, sizes, reaches, regions = set(), [], [], [], []
            for shingles in W.shingle_sets(batch.column(0), size):
                point = _point(shingles)
                if point in seen or not len(shingles):
                    continue
                seen.add(point)
                n = len(shingles)
                window = n - -(-percent * n // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    late = known[at] == shingles
                    shingles = np.concatenate([shingles[~late], last[np.sort(place[at[late]])]])
                points.append(point)
                sizes.append(n)
                reaches.append(n - np.arange(window))
                regions.append(shingles[:window].view(np.int64))
            if points:
                lengths = [len(r) for r in regions]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(regions)), pa.array(np.repeat(points, lengths)),
                    pa.array(np.repeat(sizes, lengths)), pa.array(np.concatenate(reaches))], ["region", "point", "size", "reach"])

    return docs.select("text").mapInArrow(run, "region bigint, point bigint, size bigint, reach bigint")


def _shared_regions(regions: DataFrame, percent: int) -> DataFrame:
    """The rows of regions that hold several points, one of them at home. Every region is shuffled once."""
    whole = Window.partitionBy("region")
    home = _may_link(F.col("size"), F.col("reach"), F.col("size"), F.col("reach"), percent)
    return regions.select("*", F.min("point").over(whole).alias("low"), F.max("point").over(whole).alias("high"),
                          F.max(home).over(whole).alias("home")).where("home AND low != high").select(*regions.columns).distinct()


def _texts_of(points: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """``point`` and ``text`` of the given points, read from ``docs``.

    A bit set of the wanted texts leaves the others out before anything is shuffled. Equal sets have the
    same shingles, so any of their texts will do.
    """
    wanted = stored(profiles.join(points, "point", "left_semi").groupBy("point").agg(F.min("text_key").alias("text_key")), "wanted-texts")
    slot = F.shiftrightunsigned("text_key", 64 - SCREEN_BITS)
    bits = wanted.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(text_key, {64 - SCREEN_BITS}) & 63 as int))")).alias("bits"))
    screen = np.zeros(1 << (SCREEN_BITS - 6), np.uint64)
    marked = bits.toPandas()  # at most 4 MB of bits
    screen[marked["at"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - SCREEN_BITS)
            yield batch.filter(pa.array((screen[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)))

    found = docs.select(_text_key(), "text").mapInArrow(run, "text_key bigint, text string")
    return found.join(wanted, "text_key").select("point", "text").dropDuplicates(["point"])


def _sketched(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with the least ``distance`` that their sketches allow, and whether they ``may_link``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy()
            apart = np.array([_least_difference(a.as_py(), b.as_py()) for a, b in zip(*batch.columns[3:])], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(2 * apart / (total + apart)),
                 pa.array(100 * (total - apart) >= percent * (total + apart))], ["pivot", "point", "distance", "may_link"])

    points = pairs.select("point").union(pairs.select("pivot")).distinct()
    sketches = profiles.join(points, "point", "left_semi").select("point", "n_shingles", "sketch").dropDuplicates(["point"])
    pivots = sketches.toDF("pivot", "n_pivot", "pivot_sketch")
    return pairs.join(sketches, "point").join(pivots, "pivot").select(
        "pivot", "point", F.col("n_shingles") + F.col("n_pivot"), "sketch", "pivot_sketch").mapInArrow(
        run, "pivot bigint, point bigint, distance double, may_link boolean")


def _distances(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``pivot``, ``point``, their Jaccard ``distance``, and whether they link.

    Pairs whose sketches rule a link out have the least distance that these allow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, point, pivot_text, text = batch.columns
            heads = np.flatnonzero(np.append(True, np.diff(pivot.to_numpy()) != 0)) if len(batch) else np.zeros(0, int)
            pivots = W.shingle_sets(pivot_text.take(pa.array(heads)), size)
            starts, distance, linked = set(heads.tolist()), [], []
            for i, b in enumerate(W.shingle_sets(text, size)):
                a = next(pivots) if i in starts else a
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                union = len(both) - common
                distance.append(1 - common / union)
                linked.append(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([pivot, point, pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())],
                                             ["pivot", "point", "distance", "linked"])

    sketched = stored(_sketched(stored(pairs, "pairs"), profiles, percent), "sketched-pairs")
    apart = sketched.where("NOT may_link").select("pivot", "point", "distance", F.lit(False).alias("linked"))
    pairs = sketched.where("may_link").select("pivot", "point")
    texts = stored(_texts_of(pairs.select("point").union(pairs.select("pivot")).distinct(), profiles, docs), "pair-texts")
    pivots = texts.select(F.col("point").alias("pivot"), F.col("text").alias("pivot_text"))
    return pairs.join(texts, "point").join(pivots, "pivot").select("pivot", "point", "pivot_text", "text").mapInArrow(
        run, "pivot bigint, point bigint, distance double, linked boolean").unionAll(apart)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest ``node`` that ``a``-``b`` links reach from each linked node, as ``label``.

    Each round gives every node the smallest label among its neighbours' and then that label's own.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = step.select(F.col("node").alias("at"), F.col("label").alias("further"))
        step = stored(step.join(jump, step.label == jump.at).select(
            "node", "old", F.least("label", "further").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("old != label").isEmpty():
            return labels


def _labelled(members: DataFrame, labels: DataFrame | None, percent: int) -> DataFrame:
    """Points of the regions that may still hold links between groups, with their group's label.

    Points that reach too little for the smallest set of another group are left out. Every link between
    groups has a point at home and a point outside the region's largest group. ``to_meet`` marks the
    points of whichever kind is rarer in the region, and ``n_to_meet`` counts them. Of regions with the
    same points, the first in the common order is kept: there all of them reach furthest.
    """
    known = members.join(labels.withColumnRenamed("node", "point"), "point", "left") if labels else (
        members.withColumn("label", F.lit(None).cast("long")))
    known = known.withColumn("label", F.coalesce("label", "point"))
    least = known.groupBy("region").agg(F.min(F.struct("size", "label")).alias("least"), F.max("label").alias("high"),
                                        F.min("label").alias("low")).where("low != high").select("region", "least")
    known = known.join(least, "region").where((F.col("label") == F.col("least.label")) | _may_link(
        F.col("size"), F.col("reach"), F.col("least.size"), F.col("reach"), percent)).drop("least")
    home = _may_link(F.col("size"), F.col("reach"), F.col("size"), F.col("reach"), percent)
    groups = known.groupBy("region", "label").agg(
        F.count("*").alias("n"), F.count_if(home).alias("at_home"),
        F.sum("reach").alias("reach"), F.sum(F.xxhash64("point").cast("decimal(38,0)")).alias("points"))
    mixed = (groups.groupBy("region").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"),
                                          F.sum("at_home").alias("at_home"), F.sum("reach").alias("reach"), F.sum("points").alias("points"))
             .where("n > most.n AND at_home > 0").groupBy("n", "points").agg(
                 F.max(F.struct("reach", "region", "most", "at_home")).alias("r"))
             .select("r.region", F.col("r.most.label").alias("main"), "r.at_home", (F.col("n") - F.col("r.most.n")).alias("others")))
    return stored(known.join(mixed, "region").select(
        "region", "point", "size", "reach", "label", F.least("at_home", "others").alias("n_to_meet"),
        F.when(F.col("at_home") < F.col("others"), home).otherwise(F.col("label") != F.col("main")).alias("to_meet")), "mixed-regions")


def _may_link(size: Column, reach: Column, other_size: Column, other_reach: Column, percent: int) -> Column:
    """Whether two sets can share enough if their first common shingle is the region's."""
    return percent * (size + other_size) <= (100 + percent) * F.least(reach, other_reach)


def _link_regions(members: DataFrame, profiles: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Labels of all points that links within the regions join to others.

    The first rounds have one pivot per region, the same one in many regions, and mostly from its largest
    group. They connect most large groups of near copies, so that few of their pairs are ever compared.
    """
    near = 1 - percent / 100
    links = labels = checked = None
    leaf = F.col("n_to_meet") <= LEAF_POINTS
    may_link = _may_link(F.col("size"), F.col("reach"), F.col("pivot_size"), F.col("pivot_reach"), percent)
    # Of near copies, those with the fewest shingles of their own are close to most others.
    central = F.round(1 - F.col("reach") / F.col("size"), 2)
    grouped, single, splits = _labelled(members, None, percent), True, 0
    left = grouped.where("to_meet").count()
    for turn in count():
        if not left:
            return labels
        order = F.xxhash64("point", F.lit(turn))
        part = F.lit(0) if single else F.when(leaf, F.col("point")).otherwise(F.pmod(order, F.lit(FIRST_PIVOTS << splits)))
        pivots = (grouped if single else grouped.where("to_meet")).groupBy("region", part.alias("part")).agg(F.min_by(F.struct(
            F.col("point").alias("pivot"), F.col("label").alias("pivot_label"), F.col("size").alias("pivot_size"),
            F.col("reach").alias("pivot_reach")), F.struct(central, order)).alias("p"))
        pairs = grouped.join(pivots.select("region", "p.*"), "region").where("label != pivot_label")
        pairs = pairs.where(may_link if single else ~leaf | ((~F.col("to_meet") | (F.col("pivot") < F.col("point"))) & may_link))
        pairs = pairs.select("pivot", "point").distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["pivot", "point"], "left_anti")
        found = stored(_distances(pairs, profiles, docs, size, percent), "distances")
        checked = found if checked is None else checked.unionAll(found)
        new = found.where("linked").select(F.col("pivot").alias("a"), F.col("point").alias("b"))
        if not new.isEmpty():
            links = new if links is None else links.unionAll(new)
            labels = connected_groups(links)
        if single:
            grouped, before = _labelled(grouped.select(*members.columns), labels, percent), left
            left = grouped.where("to_meet").count()
            single = left < SETTLING * before
            continue
        large = grouped.where(~leaf)
        if large.isEmpty():
            return labels
        # Pivots have met all others of their region. The rest splits around one of them.
        pivots = stored(pivots.join(large.select("region").distinct(), "region", "left_semi").select("region", "p.pivot"), "pivots")
        still = _labelled(large.select(*members.columns), labels, percent)
        rest = (still.join(pivots.withColumnRenamed("pivot", "point"), ["region", "point"], "left_anti")
                .join(pivots.groupBy("region").agg(F.min("pivot").alias("pivot")), "region")
                .join(checked.select("pivot", "point", "distance"), ["pivot", "point"], "left"))
        inner = F.when(F.coalesce("distance", F.lit(0.0)) <= 2 * near + 1e-9, F.lit(0))
        outer = F.when(F.coalesce("distance", F.lit(1.0)) > near - 1e-9, F.lit(1))
        grouped = _labelled(rest.select("region", "point", "size", "reach", F.explode(F.array_compact(F.array(inner, outer))).alias("side")).select(
            F.xxhash64("region", "side").alias("region"), "point", "size", "reach"), labels, percent)
        left, splits = grouped.where("to_meet").count(), splits + 1


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included. Texts
    with fewer words than a shingle are one shingle; null texts and texts without words have none and
    link with nothing; repeated rows are equal sets. An empty table gives no rows.
    """
    with freed_shuffles(docs.sparkSession):
        profiles, labels = _labelled_points(docs.select(F.col("doc_id").cast("long"), "text"), size, percent)
    labelled = profiles.select("doc_id", "n_shingles", "point").join(
        labels, F.col("point") == F.col("node"), "left").withColumn("label", F.coalesce("label", "point"))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    return labelled.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _labelled_points(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Set size and point of every row, and the label of each linked point."""
    profiles = stored(_profiles(docs, size), "set-profiles")
    shared = (profiles.where("shared IS NOT NULL").select(F.explode(F.arrays_zip("shared", "times")).alias("s"))
              .groupBy("s.shared").agg(F.sum("s.times").alias("times")).orderBy(F.desc("times"), "shared").limit(MAX_LAST))
    last = np.array([r.shared for r in shared.collect()][::-1], np.int64).view(np.uint64)

    members = stored(_shared_regions(_regions(docs, size, percent, last), percent), "shared-regions")
    labels = _link_regions(members, profiles, docs, size, percent)
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "node bigint, label bigint")
    return profiles, labels


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
