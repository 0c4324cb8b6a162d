"""Ticket-sales, purchase-funnel and audience analytics as Spark DataFrame jobs.

Every operator takes DataFrames and returns a lazy DataFrame. A single event is
just a one-row focal table, so the same job answers for one show or for a whole
catalog. Nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
