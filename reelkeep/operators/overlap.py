"""Exact set overlap join with prefix filtering (Chaudhuri et al. 2006)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.fingerprints import fingerprint
from reelkeep.operators.candidates import candidate_pairs, estimate_pair_partitions
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.masks import MASK_BITS, PARTNER_COLUMNS, find_nearest_masks
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.ranking import RANK, top_n_per_group
from reelkeep.schemas import INT, LONG
from reelkeep.workspace import materialize, small_tasks

_FREQUENT_ELEMENT_THRESHOLD = 250


def find_overlapping_sets(
    rows: DataFrame,
    set_id_col: str,
    element_col: str,
    min_shared: int,
    *,
    best: int | None = None,
    crowd: int = _FREQUENT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Return the pairs of sets (`left` < `right`) that share at least `min_shared` elements.

    `shared` is the exact intersection size and `similarity` the exact Jaccard index.

    Elements are ordered by ascending frequency, and those in more than `crowd` sets are frequent.
    The frequent elements among a set's last `min_shared` - 1 form its suffix and all others its
    prefix. If two sets overlap enough, their rarest shared element is in both prefixes, so only
    prefixes generate candidates. A very frequent element falls mostly in suffixes, where it
    generates no pairs. An infrequent element pairs a set with fewer than `crowd` others and is
    counted immediately, since looking it up later would shuffle the candidates again.

    Sets that share several frequent elements still produce a quadratic number of pairs. Pass
    `best` to avoid this and return only the pairs selected by `find_top_matches`.
    """
    if best is None:
        with small_tasks(rows):
            members = _build_memberships(rows, set_id_col, element_col)
            sets = _compute_set_stats(members, min_shared, crowd, [])
            return _compute_overlaps(members, sets, min_shared, None, crowd, [])
    top_matches = find_top_matches(
        rows, set_id_col, element_col, min_shared, best, crowd=crowd
    )
    pair_exprs = "least(id, partner) AS left", "greatest(id, partner) AS right"
    return top_matches.selectExpr(*pair_exprs, "shared", "similarity").distinct()


def find_top_matches(
    rows: DataFrame,
    set_id_col: str,
    element_col: str,
    min_shared: int,
    best: int,
    *,
    crowd: int = _FREQUENT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Return each set's top `best` matches as `id`, `row_rank`, `partner`, `shared`, `similarity`.

    Results are exact and ranked by similarity, then id. Up to 64 of the elements that occur in more
    than `crowd` sets are encoded as a bitmask per set and generate no candidates. Sets that share
    only masked elements are matched by a nearest-neighbor search over the masks, pruned by each
    set's lowest-ranked match. The remaining frequent elements skip pairs that provably rank in
    neither set's top matches.
    """
    with small_tasks(rows):
        members = _build_memberships(rows, set_id_col, element_col)
        frequent_elements = (
            members.filter(_is_frequent(crowd)).select("place").distinct()
        )
        masked_elements = [
            row.place.element
            for row in frequent_elements.orderBy(F.desc("place")).take(MASK_BITS)
        ][::-1]
        sets = _compute_set_stats(members, min_shared, crowd, masked_elements)
        pairs = _compute_overlaps(
            members, sets, min_shared, best, crowd, masked_elements
        )
        with small_tasks(pairs):
            return materialize(
                _lists(pairs, sets, min_shared, best, len(masked_elements)), "partners"
            )


def _lists(
    pairs: DataFrame, sets: DataFrame, min_shared: int, best: int, num_bits: int
) -> DataFrame:
    """Return each set's top `best` matches from `pairs` and the matches found by bitmask alone."""
    symmetric_pairs_expr = (
        "inline(array(struct(left, right), struct(right AS left, left AS right)))"
    )
    matches = pairs.selectExpr(symmetric_pairs_expr, "shared", "similarity").toDF(
        *PARTNER_COLUMNS
    )
    order_by = [F.desc("similarity"), "partner"]
    if num_bits >= min_shared:
        mask_matches = find_nearest_masks(
            sets.select("id", "size", "mask"), num_bits, min_shared, best
        )
        # A match appears at most twice, so it is safe to keep 2 * best rows before deduplicating.
        top_candidates = top_n_per_group(
            matches.union(mask_matches), ["id"], order_by, 2 * best
        )
        max_exprs = (F.max(name).alias(name) for name in ("shared", "similarity"))
        matches = top_candidates.groupBy("id", "partner").agg(*max_exprs)
    ranked = top_n_per_group(matches, ["id"], order_by, best)
    return ranked.select("id", RANK, *PARTNER_COLUMNS[1:])


def _compute_overlaps(
    members: DataFrame,
    sets: DataFrame,
    min_shared: int,
    best: int | None,
    crowd: int,
    masked_elements: list,
) -> DataFrame:
    """Compute the `find_overlapping_sets` pairs that share at least one unmasked element."""
    is_pairable = (F.col("place.count") > 1) & ~F.col("element").isin(masked_elements)
    is_frequent = _is_frequent(crowd)
    prefixes = join_skewed(members.filter(is_pairable), sets, "id").filter(
        ~is_frequent | _is_in_prefix()
    )
    prefixes = prefixes.select(
        "number", "element", "place", "prefix_end", "mask", "crowded"
    )
    prefixes = materialize(prefixes, "prefixes")

    dominated_col = (
        None if best is None or prefixes.filter(is_frequent).isEmpty() else "outranked"
    )
    if dominated_col:
        dominated = (
            _find_dominated_members(members.filter(is_frequent), sets, best)
            .filter(is_pairable)
            .drop("place")
        )
        dominated = materialize(dominated, "outranked").withColumn(
            dominated_col, F.lit(True)
        )
        flagged = prefixes.join(dominated, ["number", "element"], "left").fillna(
            False, dominated_col
        )
        prefixes = materialize(flagged, "prefixes")

    # Candidates far outnumber members, so base the partition count on the number of candidates.
    num_partitions = estimate_pair_partitions(prefixes, ["element"], dominated_col)
    with small_tasks(members, num_partitions):
        pairs = _count_prefix_overlap(
            prefixes, min_shared, dominated_col, num_partitions
        )
        if dominated_col:
            pairs = _count_dominated_overlap(pairs, dominated)
        pairs = _count_suffix_overlap(
            pairs, members.filter(is_pairable & is_frequent), sets, min_shared
        )
        return materialize(_with_similarity(pairs, sets), "overlaps")


def _with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = join_skewed(
        pairs, sets.select(F.col("number").alias("right"), "id", "size"), "right"
    )
    similarity = F.col("shared") / (
        F.col("left_size") + F.col("size") - F.col("shared")
    )
    return pairs.select(
        F.least("left_id", "id").alias("left"),
        F.greatest("left_id", "id").alias("right"),
        "shared",
        similarity.alias("similarity"),
    )


def _build_memberships(rows: DataFrame, set_id_col: str, element_col: str) -> DataFrame:
    """Return distinct (`id`, `element`) rows with `place`, a sort key by element frequency."""
    members = rows.select(
        F.col(set_id_col).alias("id"), F.col(element_col).alias("element")
    ).distinct()
    with_counts = join_skewed(members, members.groupBy("element").count(), "element")
    sort_key = F.struct("count", "element").alias("place")
    return materialize(with_counts.select("id", "element", sort_key), "members")


def _compute_set_stats(
    members: DataFrame, min_shared: int, crowd: int, masked_elements: list
) -> DataFrame:
    """Compute the `size` and a surrogate key `number` for sets of at least `min_shared` elements.

    `mask` has a bit for each of the set's masked elements. `crowded` counts its other frequent
    elements, and `tail` lists those in its suffix. `prefix_end` is the sort key of the last
    frequent element in its prefix, or null.
    """

    def to_mask_bit(element: Column) -> Column:
        position = (
            F.array_position(F.lit(masked_elements), element)
            if masked_elements
            else F.lit(0)
        )
        return F.call_function(
            "shiftleft", (position > 0).cast(LONG), position.cast(INT) - 1
        )

    is_frequent = _is_frequent(crowd)
    is_masked = F.col("element").isin(masked_elements)
    most_frequent = top_n_per_group(
        members.filter(is_frequent), ["id"], [F.desc("place")], min_shared
    )
    sort_key = F.col("place")
    is_in_suffix = F.col(RANK) < min_shared
    suffixes = most_frequent.groupBy("id").agg(
        F.max(F.when(~is_in_suffix, sort_key)).alias("prefix_end"),
        F.sort_array(F.collect_list(F.when(is_in_suffix & ~is_masked, sort_key)))[
            "element"
        ].alias("tail"),
    )
    stats = members.groupBy("id").agg(
        F.count("*").alias("size"),
        F.bit_or(to_mask_bit(F.col("element"))).alias("mask"),
        F.count_if(is_frequent & ~is_masked).alias("crowded"),
    )
    eligible = stats.filter(F.col("id").isNotNull() & (F.col("size") >= min_shared))
    # Materialize the surrogate keys so that they are stable across later stages and retries.
    sets = eligible.join(suffixes, "id", "left").withColumn(
        "number", F.monotonically_increasing_id()
    )
    return materialize(sets, "sets")


def _is_frequent(crowd: int) -> Column:
    return F.col("place.count") > crowd


def _is_in_prefix() -> Column:
    """Check whether a frequent element is in its set's prefix. Infrequent elements always are."""
    return F.col("place") <= F.col("prefix_end")


def _count_prefix_overlap(
    prefixes: DataFrame, min_shared: int, dominated_col: str | None, num_partitions: int
) -> DataFrame:
    """Generate candidates and count their prefix and mask overlap. The left prefix ends first.

    Only frequent elements remain to be counted, so a candidate that has too few of them to reach
    `min_shared` is pruned here, before any further shuffle.
    """
    prefix_entries = prefixes.withColumn(
        "set", F.struct("prefix_end", "number", "mask", "crowded")
    )
    mask_overlap = F.bit_count(F.col("left.mask").bitwiseAND(F.col("right.mask")))
    return (
        candidate_pairs(
            prefix_entries,
            ["element"],
            "set",
            passive=dominated_col,
            width=num_partitions,
        )
        .groupBy(
            F.col("left.number").alias("left"), F.col("right.number").alias("right")
        )
        .agg(
            (F.count("*") + F.max(mask_overlap)).alias("shared"),
            F.max(F.least("left.crowded", "right.crowded")).alias("uncounted"),
        )
        .filter(F.col("shared") + F.col("uncounted") >= min_shared)
        .drop("uncounted")
    )


def _find_dominated_members(
    frequent_members: DataFrame, sets: DataFrame, best: int
) -> DataFrame:
    """Find prefix members whose set is identical to `best` earlier sets from that element onward.

    Sets are ordered by size, then id. Any set that shares no rarer element with a dominated set
    overlaps at least as much with each of those earlier sets, and therefore ranks them higher.
    """
    fingerprints = fingerprint("element")
    suffix_sums = OrderedGroups.of(
        frequent_members, ["id"], [F.desc("place")]
    ).with_running_sums(**fingerprints)
    prefix_members = join_skewed(suffix_sums.rows, sets, "id").filter(_is_in_prefix())
    top_members = top_n_per_group(
        prefix_members, ["element", *fingerprints], ["size", "id"], best
    )
    dominated = prefix_members.join(top_members, ["number", "element"], "left_anti")
    return dominated.select("number", "element", "place")


def _count_dominated_overlap(pairs: DataFrame, dominated: DataFrame) -> DataFrame:
    """Add elements dominated in both sets to `shared`, since candidate generation skips them."""
    left_members = dominated.select(F.col("number").alias("left"), "element")
    right_members = dominated.toDF("right", "element", "found")
    probes = join_skewed(pairs, left_members, "left", "left")
    return (
        join_skewed(probes, right_members, ["right", "element"], "left")
        .groupBy("left", "right")
        .agg((F.max("shared") + F.count("found")).alias("shared"))
    )


def _count_suffix_overlap(
    pairs: DataFrame, frequent_members: DataFrame, sets: DataFrame, min_shared: int
) -> DataFrame:
    """Add the suffix overlap to `shared`, pruning candidates once they cannot reach `min_shared`.

    The left prefix ends first, so every shared element not yet counted is in the left suffix.
    """
    left_sets = sets.selectExpr(
        "number AS left", "id AS left_id", "size AS left_size", "tail"
    )
    pairs = join_skewed(pairs, left_sets, "left")
    keyed_members = join_skewed(
        frequent_members, sets.filter(F.col("crowded") > 0), "id"
    )
    right_members = keyed_members.selectExpr(
        "number AS right", "element", "true AS found"
    )
    for position in range(1, min_shared):
        probes = pairs.withColumn("element", F.get("tail", position - 1))
        pairs = (
            join_skewed(probes, right_members, ["right", "element"], "left")
            .withColumn(
                "shared", F.col("shared") + F.col("found").isNotNull().cast(INT)
            )
            .filter(F.col("shared") > position)
            .drop("element", "found")
        )
    return pairs
