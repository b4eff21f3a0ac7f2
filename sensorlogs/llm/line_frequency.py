"""Removal of a site's boilerplate lines by how many of its pages carry them.

For each host, the pages that contain a line are divided by all pages of the host; lines
above a given share are boilerplate there and leave every page of that host. Copies of one
page count once, so that many of them don't turn its content into boilerplate. Only DataFrame
functions are used.

Copies may differ in a few words. To find them, the distinct words of each page with frequent
lines are put in the order of their hashes. Sixteen runs of eight neighbours are its keys, and
pages with a common key are copies: one run or another survives a few changed words, while
pages that share only a menu or footer have words of their own in each run.

Boilerplate comes from a template, and a site has one for each of its sections, so a footer
or menu need not be on most pages: one of dozens of sections holds a few percent of them. What
people write is on one page, or on the few that quote it. The share between the two is 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlogs.store import stored

#: DuckDB SQL over ``documents`` for ``drop_boilerplate_lines`` with its default settings:
#: the remaining text of each document and how many lines left it.
BOILERPLATE_FREE_TEXTS = r"""
with pages as (select coalesce(source, '') as host, text, string_split(text, chr(10)) as lines
               from documents where text is not null group by 1, 2),
totals as (select host, count(*) as pages from pages group by 1),
frequent as (select host, line from (select distinct host, text, unnest(lines) as line from pages)
             join totals using (host) where regexp_matches(line, '[^ \t\n\r\f\v]')
             group by host, line, pages having count(*) >= 3 and count(*) > 0.01 * pages),
marked as (select distinct host, text, line from (select host, text, unnest(lines) as line from pages)
           join frequent using (host, line)),
hashed as (select host, text, md5(text) as page,
                  list_sort(list_transform(list_distinct(string_split(replace(text, chr(10), ' '), ' ')), lambda x: md5(x))) as h
           from (select distinct host, text from marked)),
keys as (select distinct host, text, page, list_slice(list_concat(h, h[1:7]), start, start + 7) as key
         from (select *, greatest(1, coalesce(list_position(list_transform(h, lambda x: x[1]), digit), 1)) as start
               from hashed, (select unnest(string_split('0 1 2 3 4 5 6 7 8 9 a b c d e f', ' ')) as digit))),
firsts as (select host, key, min(page) as first from keys group by 1, 2),
copies as (select host, text, min(first) as first from keys join firsts using (host, key) group by 1, 2),
fewer as (select host, any_value(pages) - count(*) + count(distinct first) as pages from copies join totals using (host) group by 1),
common as (select host, line from marked join copies using (host, text) join fewer using (host)
           group by host, line, pages having count(distinct first) >= 3 and count(distinct first) > 0.01 * pages),
own as (select host, list(line) as common from common group by 1)
select doc_id, case when common is null then text
         else array_to_string(list_filter(string_split(text, chr(10)), lambda x: not list_contains(common, x)), chr(10))
       end as text,
       coalesce(len(list_filter(string_split(text, chr(10)), lambda x: list_contains(common, x))), 0) as n_lines_dropped
from documents left join own on host = coalesce(source, '')
"""


def _page_keys(text: Column) -> Column:
    """The keys of a page, of which copies with a few other words have at least one too."""
    words = F.array_distinct(F.split(F.translate(text, "\n", " "), " ", -1))
    hashes = F.sort_array(F.transform(words, F.md5))

    def keys(x: Column) -> Column:
        starts = [F.greatest(F.array_position(x["digits"], digit), F.lit(1)).cast("int") for digit in "0123456789abcdef"]
        return F.array_distinct(F.array(*[F.xxhash64(F.slice(x["ring"], at, 8)) for at in starts]))

    # As the variable of a function, an array is computed once, however often it is used.
    ring = F.transform(F.array(hashes), lambda h: F.struct(
        F.concat(h, F.slice(h, 1, 7)).alias("ring"), F.transform(h, lambda x: F.substring(x, 1, 1)).alias("digits")))
    return F.transform(ring, keys)[0]


def _copies_as_one(pages: DataFrame) -> DataFrame:
    """``host, page, lines, first`` for distinct pages with ``keys``: ``first`` is the same for
    copies of one page."""
    each = pages.select("host", "page", "lines", F.explode("keys").alias("key"))
    shared = stored(each.groupBy("host", "key").agg(F.min("page").alias("least"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "keys-of-copies")
    return (each.join(shared, ["host", "key"], "left").groupBy("host", "page", "lines")
            .agg(F.min(F.coalesce("least", "page")).alias("first")))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                      max_share: float = 0.01, min_pages: int = 3) -> DataFrame:
    """Per host, the hashes of its boilerplate lines: ``host, lines``.

    A line is boilerplate on a host if more than ``max_share`` of the host's pages contain
    it, and at least ``min_pages`` do, as a share of one or two pages says nothing. As
    every such line takes that share of the pages, a host has at most (its mean lines per
    page / ``max_share``) of them, however large it is."""
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    with_words = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^ \t\n\r\f\x0B]"))
    lines = pages.select("host", "page", F.explode(F.array_distinct(
        F.transform(with_words, lambda x: F.xxhash64(x)))).alias("line"))

    def frequent(lines: DataFrame, totals: DataFrame) -> DataFrame:
        counts = (lines.groupBy("host", "line").agg(F.count_distinct("page").alias("n"))
                  .where(F.col("n") >= min_pages))
        return (counts.join(totals, "host").where(F.col("n") > F.lit(max_share) * F.col("pages"))
                .groupBy("host", "pages").agg(F.collect_list("line").alias("lines")))

    found = stored(frequent(lines, totals), "frequent-lines")
    own = F.array_intersect(F.transform(F.split("text", "\n", -1), lambda x: F.xxhash64(x)), "lines")
    marked = (pages.join(found, "host").where(F.size(own) > 0)
              .select("host", F.md5("text").alias("page"), own.alias("lines"), _page_keys(F.col("text")).alias("keys")))
    counted = stored(_copies_as_one(stored(marked.distinct(), "pages-with-frequent-lines")), "copies-as-one")
    fewer = (counted.groupBy("host").agg((F.count_distinct("page") - F.count_distinct("first")).alias("copies"))
             .join(found, "host").select("host", (F.col("pages") - F.col("copies")).alias("pages")))
    return frequent(counted.select("host", F.col("first").alias("page"), F.explode("lines").alias("line")),
                    fewer).select("host", "lines")


def drop_boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                           max_share: float = 0.01, min_pages: int = 3) -> DataFrame:
    """``docs`` without the boilerplate lines of each row's host, and ``n_lines_dropped``.

    Lines end at ``\\n``; blank ones stay. A null host is a host of its own (the same as an
    empty name), and a null text stays null. A page of nothing but boilerplate keeps an empty
    text. Repeated rows stay repeated; a column named ``n_lines_dropped`` is replaced."""
    common = stored(boilerplate_lines(docs, host_col, text_col, max_share, min_pages), "boilerplate-lines")
    joined = docs.join(common.select(F.col("host").alias("_host"), F.col("lines").alias("_common")),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")) == F.col("_host"), "left")
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains("_common", F.xxhash64(x)))
    with_kept = joined.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    out = {c: F.col(c) for c in docs.columns}
    out[text_col] = F.coalesce(F.array_join("_kept", "\n"), F.col(text_col)).alias(text_col)
    out["n_lines_dropped"] = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("n_lines_dropped")
    return with_kept.select(*out.values())
