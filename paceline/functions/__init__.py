"""Column-level helpers built only from native Spark expressions."""

from paceline.functions.times import (
    duration_seconds,
    chip_seconds,
    bucket_index,
    mean_rounded,
)
from paceline.functions.text import clean_text, unicode_strip, casefold
from paceline.functions.keys import runner_key, field_value
