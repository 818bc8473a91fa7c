"""Column expressions: the per-row parsers and codecs, built from Spark's
JVM-side functions so they stay inside whole-stage code generation."""

from wxlake.functions.text import blank_to_null, clean_line, is_blank, split_fields, strip_ws
from wxlake.functions.numbers import coordinate_pair, lenient_number, single_precision
from wxlake.functions.dates import lenient_date
from wxlake.functions.json import decode_message, encode_record, is_json_object

__all__ = [
    "blank_to_null", "clean_line", "is_blank", "split_fields", "strip_ws",
    "coordinate_pair", "lenient_number", "single_precision", "lenient_date",
    "decode_message", "encode_record", "is_json_object",
]
