"""Ready-to-run catalogue jobs over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import catalog
from slotwise.plans import duckdb_sql as sql
from slotwise.plans.context import Tables, save


def list_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service of each company, by category then name."""
    return catalog.list_services(Tables(spark, tables_dir).services())


def list_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening windows from Monday to Sunday, then by start."""
    return catalog.list_availability(Tables(spark, tables_dir).availability())


def public_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published services per company in catalogue order."""
    return catalog.public_services(Tables(spark, tables_dir).services())


def service_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin price list with euro text prices."""
    return catalog.service_price_list(Tables(spark, tables_dir).services())


def catalog_sections(spark: SparkSession, tables_dir: str, include_uncategorized: bool = False) -> DataFrame:
    """Public catalogue sections and display lines per company."""
    return catalog.catalog_sections(Tables(spark, tables_dir).services(), include_uncategorized)


def public_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published booking link with its catalogue; written as one table keyed by slug."""
    t = Tables(spark, tables_dir)
    return save(catalog.public_catalog_pages(t.raw("companies"), t.services()), "public_catalog_pages")


def purge_inactive_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove unpublished services; booking items stay untouched. Writes the new snapshot."""
    remaining = catalog.purge_inactive_services(Tables(spark, tables_dir).services())
    snapshot = save(remaining, "purge_inactive_services", "services")
    return snapshot.select("id", "company_id", "name", "category")


_SERVICES = f"""
  SELECT company_id, id, name, {sql.cents('price')} AS price, duration, category, description, is_active = 1 AS is_active
  FROM services
"""

# Every service by category (NULL as '') then name, then id.
LIST_SERVICES_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY company_id ORDER BY coalesce(category, ''), name, id) AS INTEGER) AS position
FROM ({_SERVICES}) s
"""

# Published services in catalogue order.
PUBLIC_SERVICES_SQL = f"""
SELECT company_id, id, name, price, duration, category, description,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY coalesce(category, ''), name, id) AS INTEGER) AS position
FROM ({_SERVICES}) s WHERE is_active
"""

# Price list with euro text.
SERVICE_PRICE_LIST_SQL = f"""
SELECT company_id, id, name, '€' || replace(CAST(coalesce(price, 0) AS VARCHAR), '.', ',') AS price_text,
       duration, category, is_active AS active
FROM ({_SERVICES}) s
"""

# Readable windows, Monday first, other day texts last.
LIST_AVAILABILITY_SQL = f"""
WITH a AS (SELECT company_id, id, day, {sql.hhmm('start_time')} AS s, {sql.hhmm('end_time')} AS e,
                  CAST(coalesce(nullif(list_position({sql.DAY_NAMES}, day), 0), 8) AS INTEGER) AS day_rank
           FROM availability)
SELECT company_id, id, day, day_rank, {sql.fmt_hhmm('s')} AS start_time, {sql.fmt_hhmm('e')} AS end_time,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY day_rank, s, id) AS INTEGER) AS position
FROM a WHERE s IS NOT NULL AND e IS NOT NULL
"""
