"""bizlens: customer and operations analytics as native Spark DataFrame jobs.

Four suites sit on a small set of shared operators:

* ``bizlens.plans.loyalty``      restaurant loyalty (spend, favourites, points)
* ``bizlens.plans.delivery``     pizza delivery (cleaning, courier metrics, recipes, revenue)
* ``bizlens.plans.subscriptions`` plan journeys, churn, point-in-time mix, billing schedules
* ``bizlens.plans.allocation``   bank node allocation, balances, data provisioning

Every job takes a ``SparkSession`` and the folder that holds the raw Parquet tables and
returns a lazy ``DataFrame``; jobs that store a table write it through
``bizlens.sources.store`` and return the stored table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
