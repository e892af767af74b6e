"""Near-duplicate tables, table families, KPI label clusters and frequent labels.

Items with equal token sets are grouped first, so copies cost nothing however
many there are. Links between different sets come from a join on each set's
rarest tokens that misses none, and every candidate is verified with its exact
Jaccard similarity. Families and clusters are the connected components of the
links between sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import where_computed
from ..session import durable
from . import structure as S
from .graph import connected_components

#: Slack for products of a threshold and a set size, so that rounding loses no pair.
EPS = 1e-9

#: Tokens in at most so many sets count as equally rare.
COMMON = 100


def grid_tokens(grids: DataFrame, min_tokens: int = 5) -> DataFrame:
    """(grid_id, pdf_path, page, tokens): distinct cleaned lower-cased non-blank cells of grids with enough tokens.

    A token stands as the 64-bit hash of its cell. Re-delivered grids keep their copies, so nothing is shuffled.
    """
    cells = F.filter(F.transform(F.flatten(S.clean_grid(F.col("grid"))), lambda c: F.lower(c)), lambda c: c != "")
    tokens = F.sort_array(F.array_distinct(F.transform(cells, lambda c: F.xxhash64(c))))
    return where_computed(grids.select("grid_id", "pdf_path", "page", tokens.alias("tokens")), F.size("tokens") >= min_tokens)


def _places(order: str, last: Column) -> Column:
    """What a set is looked up by, if its first common token is among the first ``last`` of array ``order``, and the second among one more.

    A rare token is a key by itself. A frequent one is a key with each token after it.
    """
    return F.flatten(F.transform(F.slice(order, F.lit(1), last), lambda t, i: F.when(
        t["frequent"], F.transform(F.slice(order, i + 2, last - i), lambda u: F.struct(F.xxhash64(t["token"], u["token"]).alias("key"), i.alias("at"))))
        .otherwise(F.array(F.struct(t["token"].alias("key"), i.alias("at"))))))


def similar_sets(sets: DataFrame, threshold: float, frequent: int = 3000) -> DataFrame:
    """(a, b, jaccard), a < b, of all pairs of different token sets with Jaccard similarity >= ``threshold``.

    ``sets`` has ``id`` and ``tokens`` (distinct, non-empty). Tokens are put in
    order from the rarest to the most frequent. Two sets of that similarity
    share so many tokens that the first two common ones are among the first few
    of both, and only those few are joined; the smaller set needs fewer still. A
    token in more than ``frequent`` sets is joined together with the second
    common one, so groups stay small in a large corpus. Two sets also differ in
    at least as many tokens as the parities of their hashes do, which drops
    nearly all other pairs inside the join.

    Only tokens in more than ``COMMON`` sets are counted apart. They are few beside
    the tokens of all sets, so they are sent to the sets rather than shuffled with them.
    """
    tokens = sets.select("id", F.explode("tokens").alias("token")).select("id", F.xxhash64("token").alias("token"))
    seen = F.broadcast(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") > min(COMMON, frequent)))
    bit = F.expr("shiftleft(1L, cast(token & 63 as int))")
    half = F.col("token").bitwiseAND(64) == 0
    # Different sets with one common token only have a similarity of a half at most.
    often = (F.col("seen") > frequent) & F.lit(threshold > 0.5)
    ordered = durable(tokens.join(seen, "token", "left").withColumn("seen", F.coalesce("seen", F.lit(0))).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("seen", "token", often.alias("frequent")))).alias("order"),
        F.coalesce(F.bit_xor(F.when(half, bit)), F.lit(0)).alias("odd"), F.coalesce(F.bit_xor(F.when(~half, bit)), F.lit(0)).alias("even"),
    ).withColumn("n", F.size("order")).withColumn("order", F.slice("order", F.lit(1), _few(threshold) + 1)))

    def keys(side: str, share: float) -> DataFrame:
        places = ordered.select("id", "n", "odd", "even", F.explode(_places("order", _few(share))).alias("p"))
        return places.select(F.col("p.key").alias("key"), *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "odd", "even")],
                             (F.col("n") - F.col("p.at")).alias(f"{side}_left"))

    both_n = F.col("a_n") + F.col("b_n")
    apart = sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in ("odd", "even"))
    smaller = (F.col("a_n") < F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a_id") < F.col("b_id")))
    near = keys("a", 2 * threshold / (1 + threshold)).join(keys("b", threshold), "key").where(
        smaller & (F.col("a_n") >= threshold * F.col("b_n") - EPS) & (apart <= (1 - threshold) / (1 + threshold) * both_n + EPS)
        & (F.least("a_left", "b_left") >= threshold / (1 + threshold) * both_n - EPS))
    found = near.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
    both = found.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", "x", "y", shared.alias("shared")).select(
        "a", "b", (F.col("shared") / (F.size("x") + F.size("y") - F.col("shared"))).alias("jaccard")).where(F.col("jaccard") >= threshold)


def _few(share: float) -> Column:
    """How many of a set's ``n`` tokens can hold the first one in common with a set that has at least ``share`` of them."""
    return F.col("n") - F.ceil(share * F.col("n") - EPS).cast("int") + 1


def _located_sets(grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grids with the id of their token set, and the sets: the smallest grid_id, tokens, and first and last page."""
    mark = F.struct(F.xxhash64("tokens").alias("x"), F.xxhash64(F.lit(1), "tokens").alias("y"))
    t = grid_tokens(grids).select("grid_id", F.struct("pdf_path", "page").alias("loc"), mark.alias("set"), "tokens")
    sets = durable(t.groupBy("set").agg(F.min("grid_id").alias("id"), F.min("loc").alias("low"), F.max("loc").alias("high"), F.first("tokens").alias("tokens")))
    # Grids are read again for their places, which costs less than to keep the tokens of every copy.
    return t.select("grid_id", "loc", "set").distinct().join(sets.select("set", "id"), "set").select("grid_id", "loc", "id"), sets


def near_duplicate_tables(grids: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of grids on different pages with Jaccard similarity of their cell sets at least ``threshold``."""
    members, sets = _located_sets(grids)
    same = sets.where(F.col("low") != F.col("high")).select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("jaccard"))
    a, b = (members.select(F.col("id").alias(side), F.col("grid_id").alias(f"g{side}"), F.col("loc").alias(f"l{side}")) for side in "ab")
    pairs = similar_sets(sets, threshold).unionByName(same).join(a, "a").join(b, "b")
    return pairs.where((F.col("la") != F.col("lb")) & ((F.col("a") != F.col("b")) | (F.col("ga") < F.col("gb")))).select(
        F.least("ga", "gb").alias("grid_a"), F.greatest("ga", "gb").alias("grid_b"), "jaccard")


def table_family_components(grids: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Families of near-identical grids: smallest grid_id of the component and its size.

    Grids on one page are not linked to each other. So a set of equal grids is
    connected as soon as it has two pages, and so are two similar sets together.
    """
    members, sets = _located_sets(grids)
    pages = sets.select("id", "low", "high")
    links = similar_sets(sets, threshold).join(pages.withColumnsRenamed({"id": "a", "low": "a_low", "high": "a_high"}), "a").join(pages.withColumnRenamed("id", "b"), "b")
    apart = links.where(F.least("a_low", "low") != F.greatest("a_high", "high")).select("a", "b")
    copies = sets.where(F.col("low") != F.col("high")).select(F.col("id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(apart.unionByName(copies)).select(F.col("node").alias("id"), F.col("component").alias("family"))
    found = durable(members.join(groups, "id").select("grid_id", "family"))
    size = found.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return found.join(size, "family").select("grid_id", "family", "family_size")


def kpi_label_clustering(facts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Clusters of KPI names linked by Jaccard similarity of their lower-cased word sets.

    A cluster is named by its smallest member in code-point order. Names without words or links are alone.
    """
    words = F.array_distinct(F.filter(F.split(F.lower(F.col("KPI")), "[^\\p{L}\\p{N}]+"), lambda w: w != ""))
    names = durable(facts.select("KPI").distinct().select("KPI", F.array_sort(words).alias("tokens")))
    sets = durable(names.where(F.size("tokens") > 0).groupBy("tokens").agg(F.min("KPI").alias("id")))
    groups = connected_components(similar_sets(sets, threshold).select("a", "b")).withColumnRenamed("node", "id")
    found = durable(names.join(sets, "tokens", "left").join(groups, "id", "left").select(
        "KPI", F.coalesce("component", "id", "KPI").alias("cluster")))
    size = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(size, "cluster").select("KPI", "cluster", "cluster_size")


def frequent_labels(grids: DataFrame, share: float = 0.005) -> DataFrame:
    """Labels carried by at least ``share`` of all labelled body rows, with exact counts.

    Counting is a map-side-combined aggregation; the count of labelled rows N
    comes from the same aggregated table, so a single pass over the grids
    feeds both.
    """
    pairs = S.explode_pairs(S.parsed_grids(grids), ["grid_id"])
    rows = pairs.select("grid_id", "row_idx", "label").distinct()
    counts = durable(rows.groupBy("label").agg(F.count(F.lit(1)).alias("est_count")))
    n = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(share * n)).select("label", F.col("est_count").cast("long"))
