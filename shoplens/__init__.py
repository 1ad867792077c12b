"""shoplens: marketplace order analytics on Spark.

Loads and cleans a marketplace's order, item and customer exports, measures the
customer-to-order-to-delivery funnel, estimates customer lifetime value (CLV),
segments customers by value, describes the value distribution and trains models
that predict segment and value.  Every operator is a function from DataFrames to
DataFrames so that Catalyst plans the whole job and the cluster does the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
