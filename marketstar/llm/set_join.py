"""Near duplicates: an exact Jaccard join of word-shingle sets, and the groups its links form.

The join is size-aware. What two linked sets may differ in grows with their
size, so small and large sets are found in different ways:

* A *light* set differs from its partners in a shingle or so. All its subsets of
  the fixed sizes that a partner must share are enumerated; linked sets meet in
  an equal subset.
* A *heavy* set is looked up in inverted lists. Shingles are dealt by hash into
  a few more blocks than linked sets of that size can differ in, so linked sets
  are equal in some of them, and the list of a block's exact content holds all
  possible partners. Large sets have to meet in several lists, as a common
  passage puts sets that are not linked into one or two.

The boundary is the largest size at which enumerating subsets costs less than
keeping blocks. Every pair that meets is checked on the full sets.

Equal sets are one class from the start. In a long list, as a large group of
near copies makes, pairs are not spelt out. Its members are compared with the most
typical one, and those that this leaves unconnected are looked up once more by
what sets them apart from it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.components import components
from marketstar.llm.words import chunks, find_words, mix, window_hashes, word_hashes
from marketstar.session import shared_dir

#: Up to this many members, all pairs of a list are compared.
SHORT_LIST = 8
#: Most rows of a table of a few numbers each (some 30 MB) that is sent to every task instead of moving the other side.
BROADCAST_ROWS = 500_000
#: What a row of a block list costs against a row of an enumerated subset: blocks of small sets meet by chance.
BLOCK_COST = 8
#: Sets that may differ in so many shingles or more are *firm*: they are equal to every linked set in FIRM_BLOCKS blocks.
FIRM_APART = 12
FIRM_BLOCKS = 4
#: A firm set is crowded from so many long lists on. One with fewer meets each linked set in two short lists at least.
CROWDED_LISTS = FIRM_BLOCKS - 1


def most_missing(n: int, percent: int) -> int:
    """How many of its n shingles a set can lack in a linked set (which is then no larger)."""
    return n - -(-n * percent // 100)


def light_limit(percent: int) -> int:
    """The largest size for which enumerating subsets costs less than block lists."""
    n = 1
    while True:
        subsets = sum(comb(n + 1, k) for k in range(most_missing(n + 1, percent) + 1))
        if subsets > BLOCK_COST * (most_apart(n + 1, percent) + 1):
            return n
        n += 1


def most_apart(n: int, percent: int) -> int:
    """Most shingles that stand in only one of two linked sets of up to n shingles each."""
    return 2 * n * (100 - percent) // (100 + percent)


def size_classes(percent: int) -> np.ndarray:
    """Upper bounds of the size classes of heavy sets; linked sets lie in one class or in neighbouring ones."""
    bounds = [light_limit(percent)]
    while bounds[-1] < 2**40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent))
    return np.array(bounds)


def signatures(shingles: np.ndarray, percent: int, bounds: np.ndarray) -> np.ndarray:
    """Numbers of which two linked sets have at least one in common, and FIRM_BLOCKS if one of them is firm.

    ``shingles`` are sorted and distinct; ``bounds`` are the ``size_classes``.
    """
    n, found = len(shingles), []
    spread = mix(shingles)
    if n <= bounds[0]:
        for k in range(most_missing(n, percent) + 1):
            gone = np.array(list(combinations(range(n), k)), np.int64)
            found.append(mix(spread.sum() - spread[gone].sum(axis=1)))
    at = int(np.searchsorted(bounds, n))
    classes = ([at] if at else []) + ([at + 1] if 100 * n >= percent * (bounds[at] + 1) else [])
    for c in classes:
        apart = most_apart(int(bounds[c]), percent)
        spare = 4 + apart // 6  # empty blocks of nearly any set
        blocks = apart + (FIRM_BLOCKS if apart >= FIRM_APART else 1) + spare
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        filled = block[first].astype(np.int64)
        content = np.zeros(blocks, np.uint64)
        content[filled] = np.add.reduceat(spread, first)
        signs = mix(content + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(c << 40)))
        # Linked sets are equal in more blocks than there are spare ones. Those can all be empty only if both sets
        # have that many empty blocks, so that other sets need no lists for theirs, which would be very long.
        found.append(signs[filled] if blocks - len(filled) <= spare else signs)
    return np.concatenate(found)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words is one shingle."""
    words = find_words(texts, lower=True)
    hashes, count = word_hashes(words), words.count
    value, first = window_hashes(hashes, words.row, width)
    cut = np.searchsorted(words.row[first], np.arange(len(texts) + 1))
    start = np.cumsum(count) - count
    sets = []
    for i in range(len(texts)):
        if 0 < count[i] < width:
            sets.append(window_hashes(hashes[start[i] : start[i] + count[i]], np.zeros(count[i]), int(count[i]))[0])
        else:
            own = np.sort(value[cut[i] : cut[i + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return sets


def shingle_set(width: int) -> Callable[[Column | str], Column]:
    """A column function: text to its set of shingle hashes; none for a null text or one without words."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for part in chunks(texts):
            parts.append(_lists([s.view(np.int64) for s in _shingle_sets(part, width)]))
        return pa.concat_arrays(parts)

    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), pa.int64()))


def _signed(width: int, percent: int) -> Callable[[Column | str], Column]:
    """A column function: text to the size, identity and signatures of its shingle set."""
    kind = pa.struct([("n", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("signs", pa.list_(pa.int64()))])

    bounds = size_classes(percent)

    @F.arrow_udf("n long, x long, y long, signs array<long>")
    def signed(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for part in chunks(texts):
            sets = _shingle_sets(part, width)
            total = lambda salt: pa.array(np.array([mix(s + np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64))
            signs = [signatures(s, percent, bounds).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            parts.append(pa.StructArray.from_arrays(
                [pa.array([len(s) for s in sets], pa.int64()), total(1), total(2), _lists(signs)], fields=list(kind)))
        return pa.concat_arrays(parts)

    return signed


def sized(table: DataFrame, weight: Column | None = None) -> DataFrame:
    """Send a checkpointed table to all tasks if it is small enough; otherwise the join deals out both sides.

    ``weight`` says how many numbers or digests a row holds, if it is more than a few.
    """
    rows = table.count() if weight is None else table.agg(F.coalesce(F.sum(weight + 1), F.lit(0))).first()[0]
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def _firm(n: Column, percent: int) -> Column:
    return 2 * n * (100 - percent) >= FIRM_APART * (100 + percent)


def _plausible(met: DataFrame, sizes: DataFrame, crowd: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may be linked, from one row for each short list in which they ``met``.

    Pairs of two crowded sets are left out, as those are compared in another way.
    """
    known = sizes.join(crowd.withColumn("crowded", F.lit(True)), "id", "left").select("id", "n", F.col("crowded").isNotNull().alias("crowded"))
    of = lambda name: known.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("crowded").alias(f"crowded_{name}"))
    pairs = met.groupBy("a", "b").agg(F.count("*").alias("lists")).join(of("a"), "a").join(of("b"), "b")
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return pairs.where(~(F.col("crowded_a") & F.col("crowded_b")) & (100 * small >= percent * large)
                       & ((F.col("lists") > FIRM_BLOCKS - CROWDED_LISTS) | ~_firm(large, percent))).select("a", "b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    # Sizes alone rule out many pairs, before any set travels with its pair.
    sizes = lambda name: sets.select(F.col("id").alias(name), F.size("shingles").alias(f"n_{name}"))
    near = pairs.join(sizes("a"), "a").join(sizes("b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b").distinct()
    both = near.join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    size = F.size("set_a") + F.size("set_b")
    return both.withColumn("shared", shared).where(100 * F.col("shared") >= percent * (size - F.col("shared"))).select("a", "b")


def _all_pairs(lists: DataFrame) -> DataFrame:
    """Every pair of each list of ``members``, an array that SHORT_LIST bounds."""
    one = lists.select("members", F.explode("members").alias("a"))
    return one.select("a", F.explode("members").alias("b")).where("a < b")


def _rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists of the rarest shingles of each set: ``sign``, ``id`` and ``own``, its number of shingles found nowhere else.

    With its shingles in order of frequency, a set shares one of the first few
    with every linked set. Shingles that only one set has make no list.
    """
    each = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("sign"))
    often = each.groupBy("sign").agg(F.count("*").alias("f")).where("f > 1").checkpoint()
    common = each.join(often, "sign").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("f", "sign"))).alias("common"))
    own = F.col("n") - F.size("common")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    return common.withColumn("own", own).withColumn("first", first.cast("int")).where("first > 0").select(
        "id", "own", F.explode(F.slice("common", F.lit(1), F.col("first"))).alias("s")).select("s.sign", "id", "own")


def _recentred_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of still unconnected members around a hub that can be linked at all.

    ``members`` has ``hub, id, root``, the member's ``shingles`` and those of
    its hub as ``center``. Near copies differ little from the center, so each
    is described by what it lacks or adds. Members that are not linked through
    the center can only be linked if they deviate from it in the same places,
    and then one of their rarest deviations is the same.
    """
    apart = F.concat(F.array_except("shingles", "center"), F.array_except("center", "shingles"))
    each = members.select("hub", "id", "root", F.size("shingles").alias("n"), apart.alias("apart")).withColumn("d", F.size("apart"))
    tokens = each.select("hub", "id", "root", "n", "d", F.explode("apart").alias("token")).checkpoint()
    often = tokens.groupBy("hub", "token").agg(F.count("*").alias("f")).where("f > 1")
    common = tokens.join(often, ["hub", "token"]).groupBy("hub", "id", "root", "n", "d").agg(
        F.array_sort(F.collect_list(F.struct("f", "token"))).alias("common"))
    placed = common.select("hub", "id", "root", "n", "d", F.posexplode("common").alias("at", "t"), (F.col("d") - F.size("common")).alias("own")).select(
        "hub", "id", "root", "n", "d", (F.col("own") + F.col("at")).alias("at"), F.col("t.token").alias("token")).checkpoint()
    a, b = placed.alias("a"), placed.alias("b")
    allowed = F.floor((F.col("a.n") + F.col("b.n")) * (100 - percent) / (100 + percent))
    return a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.token") == F.col("b.token"))
                  & (F.col("a.id") < F.col("b.id")) & (F.col("a.root") != F.col("b.root"))
                  & (2 * F.col("a.at") <= F.col("a.d") - F.col("b.d") + allowed)
                  & (2 * F.col("b.at") <= F.col("b.d") - F.col("a.d") + allowed)).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _connect_long_lists(lists: DataFrame, sets: DataFrame, edges: DataFrame, percent: int) -> DataFrame:
    """Links that connect all linked members of long lists, on top of the ``edges`` found so far.

    Every member of a long list is first compared with its most typical one,
    which has the fewest shingles of its own. In a group of near copies that
    connects most of them.
    """
    lists = lists.checkpoint()
    state = lists.groupBy("sign").agg(F.min(F.struct("own", "id")).alias("hub"), F.count("*").alias("size")).select(
        "sign", F.col("hub.id").alias("hub"), "size").checkpoint()
    listed = lists.select("sign", "id").join(state, "sign").checkpoint()
    pairs = _all_pairs(listed.where(F.col("size") <= SHORT_LIST).groupBy("sign").agg(F.collect_set("id").alias("members")))
    long = listed.where(F.col("size") > SHORT_LIST)
    star = long.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    edges = edges.unionByName(_linked(pairs.unionByName(star).distinct(), sets, percent)).checkpoint()
    roots = components(edges)
    # A group of near copies has many lists with the same hub; their members are taken together.
    around = long.select("hub", "id").distinct()
    rooted = around.join(roots, around["id"] == roots["node"], "left").select("hub", "id", F.coalesce("root", "id").alias("root")).checkpoint()
    parted = rooted.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("hub")
    members = (rooted.join(parted, "hub").join(sets.select("id", "shingles"), "id")
               .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("center")), "hub"))
    return edges.unionByName(_linked(_recentred_pairs(members, percent), sets, percent)).checkpoint()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar ones.

    Two documents link when their sets of ``width``-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least ``percent`` / 100. One row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached by links, its own included.

    A text with fewer words than ``width`` is one shingle. A null text or one
    without words has no shingles and links with nothing. Rows that share an id
    are one document, linked by any of its texts; rows without an id link with
    nothing and have no component. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    signed = docs.select(docs[id_col].cast("long").alias("id"), _signed(width, percent)(docs[text_col]).alias("s")).select("id", "s.*").checkpoint()
    identity = ["n", "x", "y"]
    usable = signed.where("id is not null and n > 0")
    classes = usable.groupBy(*identity).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    first = usable.join(sized(classes.where("copies > 1").withColumnRenamed("id", "first").checkpoint()), identity, "left").where(
        "first is null or first = id")
    members = first.select("id", "n", F.explode("signs").alias("sign"))
    # Nearly all lists have one member; only their two ends and length are gathered.
    lists = members.groupBy("sign").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("size")).where("a < b").checkpoint()
    longer = members.join(sized(lists.where("size > 2").select("sign", "size")), "sign").checkpoint()
    crowd = longer.where(F.col("size") > SHORT_LIST).groupBy("id", "n").agg(F.count("*").alias("lists")).where(
        (F.col("lists") >= CROWDED_LISTS) | ~_firm(F.col("n"), percent)).select("id").distinct().checkpoint()
    short = longer.where(F.col("size") <= SHORT_LIST).groupBy("sign").agg(F.collect_set("id").alias("members"))
    met = lists.where("size = 2").select("a", "b").unionByName(_all_pairs(short))
    pairs = _plausible(met, first.select("id", "n"), crowd, percent).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(crowd.withColumn("crowded", F.lit(True)), "id", "full").checkpoint()
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    sets = texts.join(sized(wanted), "id").select("id", "crowded", shingle_set(width)(F.col("text")).alias("shingles")).checkpoint()
    edges = _linked(pairs, sets, percent).checkpoint()
    crowded = sets.where("crowded")
    if not crowded.isEmpty():
        edges = _connect_long_lists(_rare_lists(crowded, percent), crowded, edges, percent)
    roots = components(edges)
    groups = (classes.join(roots, classes["id"] == roots["node"], "left").where("copies > 1 or root is not null")
              .select(*identity, F.coalesce("root", "id").alias("root")).checkpoint())
    return signed.drop("signs").join(groups, identity, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
