"""Readers for the register tables, raw CSV deliveries and report streams."""

from wellspring.sources.tables import (load_labels, load_register,
                                       load_reports, load_table)

__all__ = ["load_table", "load_register", "load_labels", "load_reports"]
