"""sourdough: a bakery's costing and sales analytics as Spark jobs.

Jobs value each order at the price, recipe and cost in force when it was
placed, keep a moving-average material cost ledger, roll recipes up into
product costs, report daily cost, revenue, stock and purchasing, and apply
validated change batches or streams while preserving history.
"""

__version__ = "0.1.0"
