"""Query plans: KPI views, load jobs, data-quality checks and dashboard analyses."""
