"""Column functions: text normalisation, parsing, money, dates and buckets."""

from martworks.functions.buckets import (
    DELAY_LABELS,
    INSTALLMENT_LABELS,
    bucket_position,
    delay_bucket,
    installment_bucket,
)
from martworks.functions.dates import elapsed_days, purchase_date_parts
from martworks.functions.ids import pack_ids, unpack_ids
from martworks.functions.money import (
    by_cents,
    cents,
    exact_avg,
    money_avg,
    money_grand_total,
    money_sum,
    pct,
    ratio,
    round_half_away,
    round_half_even,
)
from martworks.functions.parse import parse_double, parse_integer, parse_timestamp
from martworks.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    null_if_token,
    pad_zip,
    strip,
    strip_lower,
    strip_upper,
)

__all__ = [
    "DELAY_LABELS",
    "INSTALLMENT_LABELS",
    "NULL_TOKENS",
    "WHITESPACE",
    "bucket_position",
    "by_cents",
    "cents",
    "delay_bucket",
    "elapsed_days",
    "exact_avg",
    "installment_bucket",
    "money_avg",
    "money_grand_total",
    "money_sum",
    "null_if_token",
    "pack_ids",
    "pad_zip",
    "parse_double",
    "parse_integer",
    "parse_timestamp",
    "pct",
    "purchase_date_parts",
    "ratio",
    "round_half_away",
    "round_half_even",
    "strip",
    "strip_lower",
    "strip_upper",
    "unpack_ids",
]
