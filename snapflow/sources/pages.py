"""Responses of the paginated survey API: unpacking, paging completeness and landing.

A load window ``(source, date_from, date_to)`` is requested page by page until an empty
``records`` list arrives. Responses may fail and be retried, and pages may be fetched twice;
for each page the earliest successful response counts. All of it is expressed as DataFrame
operations over recorded responses, so a whole history of loads is checked in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.functions.times import truncate_millis
from snapflow.operators.versions import latest_per_key
from snapflow.sources.landing import INTEGRAL_KINDS, json_kind

WINDOW_KEY = ["source", "date_from", "date_to"]
MAX_PAGES = 24
OK = 200


def body_records(body: Column) -> Column:
    """The ``records`` list of a response body as VARIANT elements; null if the body has none."""
    v = F.try_parse_json(body)
    return F.when(json_kind(v).startswith("OBJECT"), F.try_variant_get(v, "$.records", "array<variant>"))


def integral_id(record: Column) -> Column:
    """The record's ``id`` member when it is an integral number, else null."""
    member = F.try_variant_get(record, "$.id", "variant")
    return F.when(json_kind(member).isin(*INTEGRAL_KINDS), F.try_variant_get(member, "$", "bigint"))


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every successful page body, with its 1-based position."""
    ok = pages.where(F.col("status") == OK).select(
        "request_id", *WINDOW_KEY, "page", body_records(F.col("body")).alias("__records"))
    exploded = ok.select("request_id", *WINDOW_KEY, "page", F.posexplode("__records").alias("__pos", "__rec"))
    return exploded.select(
        "request_id", *WINDOW_KEY, "page", (F.col("__pos") + 1).cast("int").alias("position"),
        integral_id(F.col("__rec")).alias("id"), F.to_json(F.col("__rec")).alias("record"))


def first_successful_pages(pages: DataFrame) -> DataFrame:
    """Per window and page number, the earliest successful response and its record count.

    Bodies are decoded here only to count records, and are not carried: the ordering shuffle
    moves narrow rows, and later steps fetch the bodies of the chosen responses by request id.
    """
    ok = (pages.where((F.col("status") == OK) & F.col("page").isNotNull())
          .select("request_id", *WINDOW_KEY, "page", "fetched_at", F.size(body_records(F.col("body"))).alias("n_records")))
    return latest_per_key(ok, [*WINDOW_KEY, "page"], [F.col("fetched_at").asc(), F.col("request_id").asc()])


def window_completion(first_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per window, ``last_page``: the least empty page p <= ``max_pages`` with pages 1..p-1 present.

    Pages are distinct positive numbers, so 1..p-1 are all present exactly when p is the
    p-th smallest present page. ``records_before`` counts the records of these pages,
    ``gapless_pages`` how many pages are present from 1 on.
    """
    w = Window.partitionBy(*WINDOW_KEY).orderBy("page")
    ranked = first_pages.withColumns({"__r": F.row_number().over(w), "__before": F.sum("n_records").over(w)})
    gapless = F.col("__r") == F.col("page")
    stop = (F.col("n_records") == 0) & (F.col("page") <= max_pages) & gapless
    end = F.min(F.when(stop, F.struct("page", "__before")))
    return ranked.groupBy(*WINDOW_KEY).agg(
        end["page"].cast("int").alias("last_page"),
        end["__before"].alias("records_before"),
        F.max(F.when(gapless, F.col("page"))).alias("gapless_pages"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_records").alias("records"),
    )


def page_counts(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Requests, failures, pages, records and completeness of every requested window."""
    requests = pages.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") != OK, F.lit(1))).alias("failed"))
    done = window_completion(first_successful_pages(pages), max_pages)
    out = requests.join(done, WINDOW_KEY, "left")
    return out.select(
        *WINDOW_KEY, "requests", "failed",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("last_page").isNotNull().alias("complete"),
        "last_page")


def datalog_text(ts: Column) -> Column:
    """An ingest instant as the landing log writes it: ISO-8601 in UTC with milliseconds."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def stamp_record(record: Column, datalog: Column) -> Column:
    """A record's JSON text with a ``datalog`` member added; other members keep their own types."""
    members = F.try_variant_get(record, "$", "map<string, variant>")
    kept = F.map_filter(members, lambda k, v: k != "datalog")
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("datalog"), datalog.cast("variant"))))


def land_windows(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Records of every complete window, stamped with the fetch time of the window's empty page.

    Incomplete windows land nothing. The stamp is the same for the whole window, so a replayed
    window lands with the same ``datalog`` and later resolution absorbs it.
    """
    first = first_successful_pages(pages)
    return landed_records(pages, first, window_completion(first, max_pages).where(F.col("last_page").isNotNull()))


def landed_records(pages: DataFrame, first: DataFrame, done: DataFrame) -> DataFrame:
    """The stamped records of the windows ``done``, which end with an empty ``last_page``.

    ``first`` is the table of :func:`first_successful_pages`. Only the bodies of the responses it
    chose are read again and exploded into records.
    """
    decided = first.join(done.select(*WINDOW_KEY, "last_page"), WINDOW_KEY)
    stamp = decided.where(F.col("page") == F.col("last_page")).select(
        *WINDOW_KEY, truncate_millis(F.col("fetched_at")).alias("datalog"))
    chosen = (decided.where(F.col("page") < F.col("last_page")).join(stamp, WINDOW_KEY)
              .select("request_id", "datalog"))
    bodies = pages.join(chosen, "request_id")
    rec = bodies.select(*WINDOW_KEY, "page", "datalog",
                        F.posexplode(body_records(F.col("body"))).alias("__pos", "__rec"))
    return rec.select(
        *WINDOW_KEY, "page", (F.col("__pos") + 1).cast("int").alias("position"),
        integral_id(F.col("__rec")).alias("id"), "datalog",
        stamp_record(F.col("__rec"), datalog_text(F.col("datalog"))).alias("record"))


def union_records(records: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Records (VARIANT column ``__rec``) as columns for the given members; missing members null.

    ``kinds`` maps member names to their widest kind; lists and objects are kept as JSON text.
    """
    types = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string"}
    cols = []
    for member, kind in sorted(kinds.items()):
        path = "$['" + member.replace("'", "\\'") + "']"
        if kind in types:
            value = F.try_variant_get(F.col("__rec"), path, types[kind])
        else:
            value = F.to_json(F.try_variant_get(F.col("__rec"), path, "variant"))
        cols.append(value.alias(member))
    return records.select(*cols)
