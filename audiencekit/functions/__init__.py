"""Column expressions shared by the operators (all Spark built-ins)."""

from audiencekit.functions.text import norm, strip_ws, blank_to_null, id_text
from audiencekit.functions.dates import ts_lit, date_lit

__all__ = ["norm", "strip_ws", "blank_to_null", "id_text", "ts_lit", "date_lit"]
