"""DataFrame-to-DataFrame operators of the payroll analysis."""
