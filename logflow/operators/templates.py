"""Templates of log lines: lines that differ only in numbers and names share one."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.tables import stage

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANY = "<*>"
MOST_TOKENS = 10
SHAPES_AT_ONCE = 50_000


def line_tokens(text: Column) -> Column:
    """The words of a line, split at spaces and tabs; any with a digit becomes ``<*>``."""
    words = F.array_remove(F.split(text, r"[ \t]+"), "")
    return F.transform(words, lambda word: F.when(word.rlike("[0-9]"), ANY).otherwise(word))


def grow_tree(shapes: list[list[str]], decided: int, most: int) -> Iterator[tuple[list[str], list[int]]]:
    """The templates of token lists that are equally long and agree in the first ``decided`` tokens.

    Yields each with the places of its lists. A node of the tree has a branch for each of its next
    tokens, or a single one for all if there are more than ``most``.
    """
    todo = [(shapes[0][:decided], range(len(shapes)))]
    while todo:
        path, members = todo.pop()
        if len(path) == len(shapes[0]):
            yield path, [*members]
            continue
        branches = defaultdict(list)
        for i in members:
            branches[shapes[i][len(path)]].append(i)
        if len(branches) > most:
            branches = {ANY: members}
        todo += [([*path, token], own) for token, own in branches.items()]


def line_templates(lines: DataFrame, most: int = MOST_TOKENS, at_once: int = SHAPES_AT_ONCE) -> DataFrame:
    """``template, lines, line_id``: how many lines share a template, and the smallest id of them.

    ``lines`` has ``line_id`` and ``text``, each id once. Lines with equally many tokens stand together at first.
    They are split by their tokens from left to right; where more than ``most`` different ones follow, they
    stay together and the template has ``<*>``.

    Lines are first counted by their tokens. A group with more than ``at_once`` different
    lists is split on the cluster, token by token, until each group fits into one task.
    """
    def counted(shapes: DataFrame) -> DataFrame:
        return shapes.groupBy("tokens", "decided").agg(F.sum("lines").alias("lines"), F.min("line_id").alias("line_id"))

    shapes = stage(counted(lines.select(line_tokens(F.col("text")).alias("tokens"), F.lit(0).alias("decided"),
                                        F.lit(1).cast("bigint").alias("lines"), "line_id")), "line-shapes")
    keys = ["width", "decided", "path"]
    while True:
        grouped = shapes.withColumn("width", F.size("tokens")) \
            .withColumn("path", F.slice("tokens", F.lit(1), F.col("decided")))
        following = F.get("tokens", F.col("decided"))
        large = stage(grouped.where(F.col("decided") < F.col("width")).groupBy(*keys)
                      .agg(F.count("*").alias("n"), F.count_distinct(following).alias("kinds"))
                      .where(F.col("n") > at_once), "large-groups")
        if large.isEmpty():
            break
        token = F.when(F.col("kinds") > most, ANY).otherwise(following)
        rest = F.slice("tokens", F.col("decided") + 2, F.size("tokens"))
        split = grouped.join(large, keys, "left").select(
            F.when(F.col("kinds").isNull(), F.col("tokens")).otherwise(F.concat("path", F.array(token), rest)).alias("tokens"),
            F.when(F.col("kinds").isNull(), F.col("decided")).otherwise(F.col("decided") + 1).alias("decided"),
            "lines", "line_id")
        shapes = stage(counted(split), "line-shapes")

    def finished(part: pd.DataFrame) -> pd.DataFrame:
        tree = grow_tree([[*tokens] for tokens in part["tokens"]], int(part["decided"].iloc[0]), most)
        return pd.DataFrame([(" ".join(path), part["lines"].iloc[own].sum(), part["line_id"].iloc[own].min())
                             for path, own in tree], columns=["template", "lines", "line_id"])

    return grouped.groupBy(*keys).applyInPandas(finished, "template string, lines bigint, line_id bigint") \
        .groupBy("template").agg(F.sum("lines").alias("lines"), F.min("line_id").alias("line_id"))
