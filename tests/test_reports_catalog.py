"""Booking reports and catalogues on hand-built rows."""

from __future__ import annotations

from slotwise.plans import catalog, reports
from tests.tables import company, write_tables


def _booking(id_, customer, price=10.0, status="completed", date="2024-03-01"):
    return {"id": id_, "company_id": 1, "customer": customer, "date": date, "start_time": "10:00",
            "end_time": "10:30", "total_price": price, "status": status}


def test_customers_are_trimmed_of_spaces_and_case_sensitive(spark):
    rows = [_booking(1, "Sam"), _booking(2, " Sam "), _booking(3, "sam"), _booking(4, " "), _booking(5, None),
            _booking(6, "\tSam")]
    folder = write_tables(spark, {"bookings": rows})
    stats = {r.customer_key: (r.total_bookings, float(r.total_revenue)) for r in reports.customer_stats(spark, folder).collect()}
    assert stats == {"Sam": (2, 20.0), "sam": (1, 10.0), "\tSam": (1, 10.0)}
    daily = reports.daily_overview(spark, folder).collect()
    assert [(r.total_bookings, float(r.revenue), r.position) for r in daily] == [(6, 60.0, 1)]


def test_invalid_dates_count_in_summary_but_not_last_date(spark):
    rows = [_booking(1, "A", date="2024-02-30"), _booking(2, "A", date="2024-02-28", status="scheduled")]
    folder = write_tables(spark, {"bookings": rows})
    (summary,) = reports.admin_booking_reports(spark, folder).collect()
    assert (summary.total_bookings, summary.scheduled, str(summary.last_date), summary.customers) == (2, 1, "2024-02-28", 1)
    assert reports.daily_overview(spark, folder).count() == 1


def test_top_customers_keeps_k_per_company(spark):
    rows = [_booking(i, f"K{i % 7}", price=float(i)) for i in range(1, 50)]
    folder = write_tables(spark, {"bookings": rows})
    top = reports.top_customers(spark, folder, k=3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert top[0].total_revenue >= top[1].total_revenue >= top[2].total_revenue


def _service(id_, category, active=1, name=None, price=12.5, description=None):
    return {"id": id_, "company_id": 1, "name": name or f"Dienst {id_}", "price": price, "duration": 30,
            "category": category, "description": description, "is_active": active}


def test_catalogue_sections_drop_null_category_and_label_blank(spark):
    folder = write_tables(spark, {"services": [_service(1, None), _service(2, ""), _service(3, "Haar"), _service(4, "Haar", active=0)]})
    assert catalog.public_services(spark, folder).count() == 3
    sections = catalog.catalog_sections(spark, folder).orderBy("section_rank").collect()
    assert [(r.label, r.section_rank) for r in sections] == [("Overige diensten", 1), ("Haar", 2)]
    assert sections[1].line == "**Dienst 3** — €12,50 • 30 min"
    with_null = catalog.catalog_sections(spark, folder, include_uncategorized=True).collect()
    assert len(with_null) == 3


def test_price_text(spark):
    folder = write_tables(spark, {"services": [_service(1, "A", price=1234.5), _service(2, "A", price=None), _service(3, "A", price=12.001)]})
    texts = {r.id: r.price_text for r in catalog.service_price_list(spark, folder).collect()}
    assert texts == {1: "€1234,50", 2: "€0,00", 3: "€12,00"}


def test_catalog_pages_for_companies_without_services(spark):
    folder = write_tables(spark, {
        "companies": [company(1, slug="a"), company(2, slug="b"), company(3, slug="")],
        "services": [_service(1, "Haar", description="Kort")],
    })
    pages = {r.slug: r for r in catalog.public_catalog_pages(spark, folder).collect()}
    assert set(pages) == {"a", "b"}
    assert pages["a"].lines == ["**Dienst 1** — €12,50 • 30 min"] and pages["a"].services == 1
    assert pages["b"].services == 0 and pages["b"].section is None
