"""Column expressions used by ingest and merge; all run inside the JVM."""

from tarmac.functions.numbers import (FLOAT_PATTERN, INT_PATTERN, double_warning,
                                      int_warning, parse_double, parse_int)
from tarmac.functions.text import (empty_to_null, null_default, province_from_region,
                                   upper_text)

__all__ = [
    "FLOAT_PATTERN", "INT_PATTERN", "parse_int", "parse_double", "int_warning",
    "double_warning", "empty_to_null", "null_default", "upper_text",
    "province_from_region",
]
