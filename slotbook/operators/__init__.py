"""DataFrame operators shared by the plans, reports and jobs."""
