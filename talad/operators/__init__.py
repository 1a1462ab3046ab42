"""DataFrame-to-DataFrame operators: ledger, billing, bulk changes, views, reports, audit."""
