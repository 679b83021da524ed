"""ledgerlens: retail sales analytics on Apache Spark.

Cleans a flat line-item export, normalizes it into a small star schema
(regions, customers, products, order headers, order items), checks the
tables' integrity rules, and computes the KPI views and dashboard analyses
on top of them. Every job is a lazy DataFrame plan, so Catalyst prunes,
pushes down and plans the work for the cluster it runs on.
"""

__version__ = "0.1.0"
