"""adyield: a PySpark marketing analytics library.

It cleans raw web-session, order, order-line, product, campaign, ad-spend and
user tables, credits each order to the session it was placed in (last touch),
and builds session, campaign-day and channel-day fact tables.  Reports on top
of the facts cover return on ad spend, contribution margin, acquisition cost,
weekly trends, customer segments, wasted spend and data quality; a regression
estimates each channel's marginal revenue per rupee of spend, and a budget
module projects the outcome of a proposed split of next month's budget.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes filters down to the scan.
"""

__version__ = "0.1.0"
