"""cardlake: card-payment analytics on Apache Spark.

Raw payment exports (transactions, companies, users, cards, products) are
loaded into bronze tables, cleaned into silver tables, laid out as gold
tables and as a star schema, and answered with reports, dashboards and
streaming jobs. Every job is a DataFrame plan that Spark optimizes and runs
in parallel; nothing is collected to the driver.
"""

__version__ = "0.1.0"
