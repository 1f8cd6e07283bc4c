"""Jobs over a folder of payroll tables: reports, training, scoring and exports."""
