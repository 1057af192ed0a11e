"""DataFrame-to-DataFrame jobs, one module per subject: slots, reports, catalogue, tenants, calls, billing, changes, keys, reminders, risk."""
