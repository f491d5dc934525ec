"""DataFrame-to-DataFrame operators: cleaning, joins, KPIs and analytics."""
