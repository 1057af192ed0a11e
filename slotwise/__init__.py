"""slotwise: Spark jobs over the exports of a multi-tenant appointment-booking service.

The package answers, for every business at once, the questions the booking service answers
one business at a time: which appointment slots are free, how bookings, revenue and customers
add up, what the public catalogue shows, which messages and call minutes a business may still
use, which reminders are due and how logged phone calls were handled.

Layout:

* ``functions``  column expressions shared by the jobs (times, money, text folding, slugs);
* ``sources``    fixed-schema readers and the ingest jobs that type the raw exports;
* ``operators``  DataFrame-to-DataFrame jobs, one module per subject;
* ``plans``      ready-to-run jobs taking ``(spark, tables_dir)``: read, compute, write;
* ``streaming``  Structured Streaming versions of the event-driven jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
