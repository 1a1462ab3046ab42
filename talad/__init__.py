"""talad: Spark jobs for the back office of weekly open-air markets.

Stall rentals, monthly rent and electricity bills, a receivables ledger with
oldest-first payment allocation, payment reversal and duplicate-charge repair,
day bookings, a waiting queue for day stalls, vendor leave, and the audit trail
of the staff app -- computed for many markets and many years at once.

Every job is a function from DataFrames to DataFrames; request logs become
command tables that are applied in arrival (``seq``) order.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
