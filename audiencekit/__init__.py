"""audiencekit: customer-lifecycle email campaigns as Spark DataFrame jobs.

The library selects campaign audiences (birthday, signup anniversary, abandoned
cart, discounted wishlist, win-back, back-in-stock and pre-order ready),
suppresses recent contacts, ranks and backfills item lists, issues repeatable
vouchers in bulk and produces job records, a delivery log and run reports.
Every operator works on whole tables in one Spark plan; nothing loops over
customers on the driver.
"""

from audiencekit.config import RunClock, Links

__all__ = ["RunClock", "Links"]
