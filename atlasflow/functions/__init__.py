"""Column expressions: text, numbers, tags and labels.

Every function here maps Columns to a Column and stays inside the JVM, so
whole-stage code generation covers it.
"""

from atlasflow.functions.text import (
    strip_ws, normalize_text, title_case, shorten,
)
from atlasflow.functions.numbers import (
    parse_number, expand_two_digit_year, magnitude, round_half_even,
    safe_ratio, log_scale, clip_lower, extract_year, default_out_of_range, nan_to_null,
)
from atlasflow.functions.tags import extract_tags, match_any_tag
from atlasflow.functions.formatting import (
    format_count, format_label,
)
