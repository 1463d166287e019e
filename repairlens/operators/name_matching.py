"""Find the ids behind names that may be misspelt, without comparing every pair of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.functions import strip_text

#: Most letters by which a name may differ.
MOST = 2


def plain_name(name: Column | str) -> Column:
    """Lower case, without outer white space and with single spaces."""
    return F.regexp_replace(strip_text(F.lower(name)), r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+", " ")


def _segment_start(letters: Column, k: int) -> Column:
    return F.floor(letters * k / (MOST + 1)).cast("int")


def _known_keys(name: str) -> Column:
    """Each third of a known name, with the name's length."""
    letters = F.length(name)
    keys = []
    for k in range(MOST + 1):
        start, end = _segment_start(letters, k), _segment_start(letters, k + 1)
        keys.append(F.concat_ws(":", letters, F.lit(k), F.substring(F.col(name), start + 1, end - start)))
    return F.array(*keys)


def _searched_keys(name: str) -> Column:
    """Parts of a name that are a third of any known name at most two letters away.

    Two changes leave one of three parts as it is. The first such part lies after no more changes than parts before it, and
    what follows it can still make up for the difference in length; that limits where it may stand.
    """
    keys = []
    for longer in range(-MOST, MOST + 1):  # letters that this name has more than the known one
        letters = F.length(name) - longer
        for k in range(MOST + 1):
            start, end = _segment_start(letters, k), _segment_start(letters, k + 1)
            for moved in range(-k, k + 1):
                if abs(longer - moved) <= MOST - k:
                    key = F.concat_ws(":", letters, F.lit(k), F.substring(F.col(name), start + moved + 1, end - start))
                    keys.append(F.when((letters > 0) & (start + moved >= 0), key))
    return F.array_compact(F.array(*keys))


def match_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Find for each distinct ``name`` the ``id`` whose known name is nearest: distance, candidates and matched_id.

    The distance counts inserted, deleted and replaced letters and is null beyond 2. candidates are the known rows at that
    distance; matched_id is null unless there is exactly one. Both sides hold plain names.
    """
    groups = known.groupBy("name").agg(F.count("*").alias("ids"), F.min("id").alias("id")).withColumnRenamed("name", "known")
    left = names.select("name", F.explode(F.array_distinct(_searched_keys("name"))).alias("key"))
    right = groups.select("known", F.explode(_known_keys("known")).alias("key"))
    pairs = left.join(right, "key").select("name", "known").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name", "known", MOST)).filter("distance >= 0").join(groups, "known")
    at_distance = pairs.groupBy("name", "distance").agg(F.sum("ids").alias("candidates"), F.min("id").alias("id"))
    nearest = at_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates", "id")).alias("_n")).select("name", "_n.*")
    return names.join(nearest, "name", "left").select(
        *names.columns, "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("id")).alias("matched_id"))


def export_name_matching(cleaned: DataFrame, companies: DataFrame, customers: DataFrame) -> DataFrame:
    """The account or customer behind each different company and customer name of a cleaned export."""
    parts = []
    for kind, dimension in (("company", companies), ("customer", customers)):
        column = f"{kind}_name"
        names = cleaned.select(plain_name(column).alias("name")).filter("name != ''").groupBy("name").agg(F.count("*").alias("export_rows"))
        known = dimension.select(plain_name(column).alias("name"), F.col(f"{kind}_id").alias("id")).filter("name != ''")
        parts.append(match_names(names, known).select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])
