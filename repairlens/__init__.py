"""repairlens: Spark analytics for repair-shop and field-support operations.

The library turns a service business's order, status, ledger and contact
tables into cleaned exports, medallion tables and three management reports
(profitability after overhead, SLA and backlog, customer recall).  Every job
is a declarative DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scan and picks join strategies at run time.
"""

__version__ = "0.1.0"
