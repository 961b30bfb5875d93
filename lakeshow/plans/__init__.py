"""The TV-show catalogue jobs: bronze, silver and gold tables, reports and data-quality views."""
