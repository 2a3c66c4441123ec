"""Ids in fewer bytes while rows are joined, grouped and counted.

Ids of 32 hexadecimal digits look random to a compressor, so as text they
take twice the bytes they need in every shuffle. Packed right after a scan,
they take half. Packed ids are strings still and stay different where the
texts differ, so everything between a scan and a write works on them as it
does on text. Only their order and their characters mean nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")


def _pack(c: str) -> str:
    """Digits take 16 bytes. Other text that long gets one more byte, so that it never equals packed digits."""
    return (
        f"CASE WHEN octet_length({c}) = 32 AND lower(hex(unhex({c}))) = {c} THEN CAST(unhex({c}) AS STRING) "
        f"WHEN octet_length({c}) < 16 THEN {c} ELSE CAST(CAST({c} AS BINARY) || X'00' AS STRING) END"
    )


def _unpack(c: str) -> str:
    return (
        f"CASE WHEN octet_length({c}) = 16 THEN lower(hex(CAST({c} AS BINARY))) WHEN octet_length({c}) < 16 THEN {c} "
        f"ELSE CAST(substring(CAST({c} AS BINARY), 1, octet_length({c}) - 1) AS STRING) END"
    )


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with every id column packed; null stays null."""
    return df.withColumns({c: F.expr(_pack(f"`{c}`")) for c in ID_COLUMNS if c in df.columns})


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with packed ids as the text they were."""
    return df.withColumns({c: F.expr(_unpack(f"`{c}`")) for c in ID_COLUMNS if c in df.columns})
