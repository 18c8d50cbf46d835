"""DataFrame-to-DataFrame operators: facts, stock, dashboards and reports."""
