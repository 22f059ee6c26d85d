"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

Lines are counted as 64-bit hashes, and summed within each task before the shuffle, so neither a
large site nor a very common line makes a large task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barolake.frames import broadcast_if_small, materialize
from barolake.llm.documents import scratch_name
from barolake.llm.words import WHITE_SPACE
from barolake.operators.joins import lookup_join


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_share: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Drop from ``text`` each line that is on more than ``max_share`` of its host's pages.

    The line must also be on ``min_pages`` pages, or a small site would lose all its text. Adds
    ``n_lines``, as they were, and ``n_lines_removed``. Every row is returned. For web pages, pass
    ``F.try_parse_url("url", F.lit("HOST"))`` as the host.

    Lines end at ``\\n`` and are compared without the white space around them. A line counts once
    per page, blank lines always stay, and a share of exactly ``max_share`` stays. Each row is a
    page, also a repeated one or one without text. Null hosts form one site. A null text stays null
    and has no lines; an empty text has one. A page of nothing but boilerplate becomes empty.
    """
    host = col(host) if isinstance(host, str) else host
    site = struct(host.cast("string").alias("host"))
    key, banned, lines, kept = map(scratch_name, ("site", "banned", "lines", "kept"))
    lists = materialize(_find_boilerplate_by_site(docs, site, max_share, min_pages))
    row_bytes = 64 + 8 * size("lines") + coalesce(octet_length("site.host"), lit(0))
    lists = broadcast_if_small(lists, row_bytes).toDF(key, banned)
    return (
        docs.join(lists, site == col(key), "left")
        .withColumn(lines, split("text", "\n"))
        .withColumn(
            kept,
            F.filter(
                lines,
                lambda line: ~_sorted_array_contains(col(banned), _hash_line(line)),
            ),
        )
        .withColumns(
            {
                "text": array_join(kept, "\n"),
                "n_lines": _count_lines(lines),
                "n_lines_removed": _count_lines(lines) - _count_lines(kept),
            }
        )
        .drop(key, banned, lines, kept)
    )


def _find_boilerplate_by_site(
    docs: DataFrame, site: Column, max_share: float, min_pages: int
) -> DataFrame:
    """Per site, the sorted hashes of its boilerplate.

    The list does not grow with the site: it is shorter than its mean page, in lines, divided by
    ``max_share``.
    """
    pages = docs.select(site.alias("site"), "text")
    totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    hashes = array_distinct(transform(split("text", "\n"), _hash_line))
    repeated = (
        pages.select("site", explode(hashes).alias("line"))
        .filter(col("line") != _hash_line(lit("")))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup_join(repeated, totals, ["site"])
        .filter(col("pages") / col("site_pages") > max_share)
        .groupBy("site")
        .agg(sort_array(collect_list("line")).alias("lines"))
    )


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _count_lines(lines: str) -> Column:
    return coalesce(array_size(lines), lit(0)).cast("long")


def _sorted_array_contains(ordered: Column, value: Column) -> Column:
    """Binary search. With ``array_contains``, a long page of boilerplate would be quadratic."""

    def advance(last_not_above: Column, bit: Column) -> Column:
        further = last_not_above + call_function("shiftleft", lit(1), bit)
        return when(get(ordered, further) <= value, further).otherwise(last_not_above)

    bits = sequence(log2(array_size(ordered)).cast("int"), lit(0))
    return get(ordered, aggregate(bits, lit(0), advance)).eqNullSafe(value)
