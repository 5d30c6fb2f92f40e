"""Column expressions: each function takes and returns a ``Column``.

They compile to native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from wellspring.functions.dates import (age_as_of, age_at_record, date_parts,
                                        parse_date, validated_age)
from wellspring.functions.numeric import (bin_numeric, log_scale,
                                          round_half_even)
from wellspring.functions.status import (failed_flag, flag_equals,
                                         normalize_label, usable_status)
from wellspring.functions.text import bool_to_text, name_key

__all__ = [
    "age_as_of", "age_at_record", "date_parts", "parse_date", "validated_age",
    "bin_numeric", "log_scale", "round_half_even", "failed_flag",
    "flag_equals", "normalize_label", "usable_status", "bool_to_text",
    "name_key",
]
