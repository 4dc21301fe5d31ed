"""Sets of words that share at least half of all their words, found without comparing all pairs.

Words are put in one order, the rarest of a group first. Two similar sets share
at least half of either one's words, so their first two shared words lie in the
first half (and two more) of both. Sets that meet in such a pair of words are
compared; a common word alone brings nobody together. Two exceptions: a word by
itself is similar to a set of two, and long sets, which have too many pairs, meet
in single words, of which they share many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcast.operators.groups import broadcast_if_small
from adcast.session import materialize

#: Sets of more words than this meet in single words, and so do those that can be similar to them.
MANY_WORDS = 16
#: Word counts are broadcast up to this many rows.
MAX_BROADCAST_WORDS = 200_000

ONE, TWO, LONG = range(3)


def similar(a: Column, b: Column) -> Column:
    """Whether two arrays of distinct words share at least half of all their words."""
    shared = F.size(F.array_intersect(a, b))
    return (shared > 0) & (3 * shared >= F.size(a) + F.size(b))


def _rarest_first(sets: DataFrame, group: str, words: str) -> DataFrame:
    """``sets`` with a stable ``__id`` and their words ordered by the number of sets of the group that have them."""
    sets = materialize(sets.withColumn("__id", F.monotonically_increasing_id()), sets.sparkSession, "word-sets")
    single = sets.select("__id", group, F.explode(words).alias("word"))
    uses = materialize(single.groupBy(group, "word").agg(F.count(F.lit(1)).alias("uses")), sets.sparkSession, "word-uses")
    ordered = (single.join(broadcast_if_small(uses, MAX_BROADCAST_WORDS), [group, "word"])
               .groupBy("__id").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("__words")))
    return materialize(sets.drop(words).join(ordered.select("__id", F.col("__words.word").alias(words)), "__id"), sets.sparkSession, "ordered-sets")


def _meeting_points(group: Column, words: Column) -> Column:
    """Hashes under which a set, its words rarest first, meets all that are similar to it."""
    n = F.size(words)
    first = F.slice(words, 1, F.floor(n / 2).cast("int") + 2)
    pairs = F.flatten(F.transform(first, lambda w, i: F.transform(
        F.slice(first, i + 2, F.size(first)), lambda v: F.xxhash64(group, F.lit(TWO), w, v))))
    none = F.array().cast("array<bigint>")
    return F.concat(
        F.when(n <= 2, F.transform(words, lambda w: F.xxhash64(group, F.lit(ONE), w))).otherwise(none),
        F.when((n >= 2) & (n <= MANY_WORDS), pairs).otherwise(none),
        F.when(n > MANY_WORDS // 2, F.transform(F.slice(first, 1, F.size(first) - 1), lambda w: F.xxhash64(group, F.lit(LONG), w))).otherwise(none))


def similar_sets(sets: DataFrame, group: str, words: str) -> DataFrame:
    """One row (``a``, ``b``) of structs for every two different sets of a group that are similar, in both directions.

    ``words`` holds distinct words and no two rows of a group the same ones. Rows
    without words or group have no partners. All columns are in both structs.
    """
    ordered = _rarest_first(sets.where(F.col(group).isNotNull() & (F.size(words) > 0)), group, words)
    met = ordered.select(F.explode(_meeting_points(F.col(group), F.col(words))).alias("point"), F.struct(*ordered.columns).alias("a"))
    pairs = met.join(met.withColumnRenamed("a", "b"), "point").where("a.__id != b.__id").where(F.col(f"a.{group}") == F.col(f"b.{group}"))
    shared = F.array_intersect(F.col(f"a.{words}"), F.col(f"b.{words}"))
    larger = F.greatest(F.size(f"a.{words}"), F.size(f"b.{words}"))
    own = F.col(f"a.{group}")
    # Sets that meet in several points are paired at the first.
    point = (F.when(larger <= 2, F.xxhash64(own, F.lit(ONE), F.get(shared, F.lit(0))))
             .when(larger <= MANY_WORDS, F.xxhash64(own, F.lit(TWO), F.get(shared, F.lit(0)), F.get(shared, F.lit(1))))
             .otherwise(F.xxhash64(own, F.lit(LONG), F.get(shared, F.lit(0)))))
    return pairs.where(similar(F.col(f"a.{words}"), F.col(f"b.{words}")) & (F.col("point") == point)).select("a", "b")
