"""Service catalogues: admin lists, the public catalogue and its sections.

Orderings are binary text order with NULL categories sorting as ''. Each ordered list gets a
per-company ``position`` (or section and line ranks) so the order survives any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, money, text
from slotwise.operators import keys


def _catalog_order():
    return [F.coalesce(F.col("category"), F.lit("")).asc(), F.col("name").asc(), F.col("id").asc()]


# Positions below are distributed ranks (keys.rank_within): a company holding a large share of
# all services or windows is numbered across many tasks instead of sorted in one.


def list_categories(categories: DataFrame) -> DataFrame:
    """Each company's categories by name (case-sensitive binary order), ties by id."""
    rows = categories.select("company_id", "id", "name", "description")
    return keys.rank_within(rows, ["company_id"], [F.col("name").asc(), F.col("id").asc()])


def list_services(services: DataFrame) -> DataFrame:
    """Every service of each company, active or not, by category then name."""
    rows = services.select(
        "company_id", "id", "name", "price", "duration", "category", "description", "is_active"
    )
    return keys.rank_within(rows, ["company_id"], _catalog_order())


def list_availability(availability: DataFrame) -> DataFrame:
    """Opening windows from Monday to Sunday, other day texts last, then by start."""
    rows = availability.select(
        "company_id",
        "id",
        "day",
        clock.dutch_day_rank(F.col("day")).alias("day_rank"),
        clock.format_hhmm(F.col("start_min")).alias("start_time"),
        clock.format_hhmm(F.col("end_min")).alias("end_time"),
        "start_min",
    )
    order = [F.col("day_rank").asc(), F.col("start_min").asc(), F.col("id").asc()]
    return keys.rank_within(rows, ["company_id"], order).drop("start_min")


def public_services(services: DataFrame) -> DataFrame:
    """Published services per company in catalogue order."""
    rows = services.filter(F.col("is_active")).select(
        "company_id", "id", "name", "price", "duration", "category", "description"
    )
    return keys.rank_within(rows, ["company_id"], _catalog_order())


def service_price_list(services: DataFrame) -> DataFrame:
    """Admin price list with prices as euro text such as '€1234,50'."""
    return services.select(
        "company_id",
        "id",
        "name",
        money.euro_text(F.col("price")).alias("price_text"),
        "duration",
        "category",
        F.col("is_active").alias("active"),
    )


def catalog_line(name, price, duration):
    """One catalogue line: '**name** — €12,50 • 30 min'."""
    return F.concat(
        F.lit("**"),
        name,
        F.lit("** — "),
        money.euro_text(price),
        F.lit(" • "),
        duration.cast("string"),
        F.lit(" min"),
    )


def catalog_sections(services: DataFrame, include_uncategorized: bool = False) -> DataFrame:
    """Published services grouped into labelled sections, one display line per service.

    Sections are the distinct exact category texts, so '', ' ' and 'Haar ' are separate;
    blank ones are labelled 'Overige diensten'. Services without a category are left out
    unless ``include_uncategorized``.
    """
    active = services.filter(F.col("is_active"))
    if not include_uncategorized:
        active = active.filter(F.col("category").isNotNull())
    sections = keys.rank_within(
        active.select("company_id", "category").distinct(),
        ["company_id"],
        [F.col("category").asc_nulls_first()],
        "section_rank",
    )
    lines = keys.rank_within(
        active.select("company_id", "category", "id", "name", "price", "duration", "description"),
        ["company_id", "category"],
        [F.col("name").asc(), F.col("id").asc()],
        "line_rank",
    )
    same_section = (lines["company_id"] == sections["company_id"]) & lines["category"].eqNullSafe(sections["category"])
    label = F.when(text.is_blank(lines["category"]), F.lit(text.OTHER_SERVICES_LABEL)).otherwise(lines["category"])
    return lines.join(sections, same_section).select(
        lines["company_id"],
        lines["category"],
        label.alias("label"),
        "section_rank",
        F.col("id").alias("service_id"),
        "line_rank",
        catalog_line(F.col("name"), F.col("price"), F.col("duration")).alias("line"),
        F.nullif(F.col("description"), F.lit("")).alias("caption"),
    )


def public_catalog_pages(companies: DataFrame, services: DataFrame) -> DataFrame:
    """Every published booking link resolved to its company and its catalogue sections.

    Lines are gathered per section (a section is one company's category, so the array stays
    the size of one section); pages without any section get one empty row. A link that several
    companies have leads to the one with the lowest id.
    """
    pages = companies.filter(F.col("slug").isNotNull() & (F.col("slug") != "")).groupBy("slug").agg(F.min(F.struct("id", "name")).alias("_first"))
    pages = pages.select("slug", F.col("_first.id").alias("company_id"), F.col("_first.name").alias("company_name"))
    sections = (
        catalog_sections(services)
        .groupBy("company_id", "category", "label", "section_rank")
        .agg(
            F.count(F.lit(1)).alias("services"),
            F.sort_array(F.collect_list(F.struct("line_rank", "line"))).alias("_lines"),
        )
        .select(
            "company_id",
            F.col("category").alias("section"),
            "label",
            "section_rank",
            "services",
            F.transform("_lines", lambda x: x["line"]).alias("lines"),
        )
    )
    with_sections = pages.join(sections, "company_id", "inner")
    published = services.filter(F.col("is_active") & F.col("category").isNotNull()).select("company_id").distinct()
    empty = pages.join(published, "company_id", "left_anti").select(
        "slug",
        "company_id",
        "company_name",
        F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("section_rank"),
        F.lit(0).cast("long").alias("services"),
        F.array().cast("array<string>").alias("lines"),
    )
    cols = ["slug", "company_id", "company_name", "section", "label", "section_rank", "services", "lines"]
    return with_sections.select(*cols).unionByName(empty.select(*cols))


def purge_inactive_services(services: DataFrame) -> DataFrame:
    """The services left after removing unpublished ones; booking items are not touched."""
    return services.filter(F.col("is_active"))
