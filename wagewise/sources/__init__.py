"""Reading the payroll tables and writing the job outputs."""

from wagewise.sources.tables import PAY_RECORDS_SCHEMA, read_table

__all__ = ["PAY_RECORDS_SCHEMA", "read_table"]
