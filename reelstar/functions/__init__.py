"""Column expressions: typing rules, path lineage, time rendering and JSON."""

from reelstar.functions.casts import as_bool, as_date, as_double, as_int, is_number
from reelstar.functions.json import metrics_payload, parse_object
from reelstar.functions.paths import media_id_of, stamp_of, state_media_id_of
from reelstar.functions.times import stamp_to_ts, utc_text

__all__ = [
    "as_bool", "as_date", "as_double", "as_int", "is_number", "metrics_payload", "parse_object",
    "media_id_of", "stamp_of", "state_media_id_of", "stamp_to_ts", "utc_text",
]
