"""restock: demand planning on Spark.

Cleans raw order lines into a fact table and dimensions, rolls them up into weekly
and monthly demand, answers the business questions asked of that demand, builds
time-series features, backtests forecasters over every product-region series in
parallel, and turns forecast error into stock policy and yearly cost impact.

Every operator is a plain ``DataFrame -> DataFrame`` function; Spark plans and
distributes the work.
"""

from restock.config import PlanningParams

__all__ = ["PlanningParams"]
