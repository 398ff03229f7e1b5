"""What changed between two releases of a table that has several lines per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import col_ref


def compare_releases(older: DataFrame, newer: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose set of different lines is not the same in both releases, which have equal text columns.

    ``change`` is 'added', 'removed' or 'changed'. For 'changed', ``changed_columns`` lists the columns whose sets of
    different values differ, sorted; it may be empty, when the same values only stand in other lines. Null equals
    only null, in keys too.

    Repeated lines are combined first. Of each key's different lines, one stands for all, and only the cells in which
    others differ from it are compared one by one. So every line is shuffled twice, whatever its number of cells, and as
    JSON text, which is shorter than an array of cells.
    """
    others = [c for c in older.columns if c not in key]
    keys = [col_ref(c).alias(f"k{i}") for i, c in enumerate(key)]
    names = [f"k{i}" for i in range(len(key))]
    line = F.to_json(F.array(*[col_ref(c) for c in others]).cast("array<string>"), {"ignoreNullFields": "false"}).alias("line")
    lines = older.select(*keys, line, F.lit(False).alias("new")).union(newer.select(*keys, line, F.lit(True).alias("new")))
    of_key = Window.partitionBy(*names)
    found = (
        lines.groupBy(*names, "line")
        .agg(F.bool_or(~F.col("new")).alias("was"), F.bool_or("new").alias("is"))
        .withColumns({
            "differs": F.bool_or(F.col("was") != F.col("is")).over(of_key),
            "old_lines": F.count_if("was").over(of_key),
            "new_lines": F.count_if("is").over(of_key),
            "usual": F.min("line").over(of_key),
        })
        .where("differs")
        .withColumns({"values": F.from_json("line", "array<string>"), "usual": F.from_json("usual", "array<string>")})
    )
    column = F.array(*[F.lit(c) for c in others]).cast("array<string>")
    cells = F.transform("values", lambda v, i: F.when(~v.eqNullSafe(F.get("usual", i)), F.struct(F.get(column, i).alias("column"), v.alias("value"))))
    unusual = F.when((F.col("old_lines") > 0) & (F.col("new_lines") > 0), F.filter(cells, lambda c: c.isNotNull()))
    names += ["old_lines", "new_lines"]
    # The usual value is in a release unless all of its lines have another one.
    keeps = (F.sum("old") < F.col("old_lines")) != (F.sum("new") < F.col("new_lines"))
    compared = (
        found.select(*names, "was", "is", F.inline_outer(unusual))
        .groupBy(*names, "column", "value")
        .agg(F.count_if("was").alias("old"), F.count_if("is").alias("new"))
        .groupBy(*names, "column")
        .agg((F.bool_or((F.col("old") > 0) != (F.col("new") > 0)) | keeps).alias("differs"))
        .groupBy(*names)
        .agg(F.array_sort(F.collect_set(F.when(F.col("differs"), F.col("column")))).alias("changed_columns"))
    )
    change = F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "removed").otherwise("changed")
    return compared.select(
        *[F.col(n).alias(c) for n, c in zip(names, key, strict=False)],
        change.alias("change"),
        F.when(change == "changed", F.col("changed_columns")).alias("changed_columns"),
    )
