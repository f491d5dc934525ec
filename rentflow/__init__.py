"""rentflow: Spark-native cleaning, KPI and analytics jobs for vehicle-rental feeds.

The package turns four raw feeds (users, vehicles, locations, rental
transactions) into typed tables and business metrics. Every operator is a
function from DataFrame to DataFrame built on Spark's DataFrame API, so
Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
